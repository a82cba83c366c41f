-- net_balances: the report as one DuckDB statement over the layer CTEs.
SELECT creditor AS username, year_month, sum(net_balance) AS net_balance FROM ledger_rounded GROUP BY ALL
