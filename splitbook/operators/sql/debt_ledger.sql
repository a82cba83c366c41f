-- debt_ledger: the report as one DuckDB statement over the layer CTEs.
SELECT debtor, creditor, year_month, net_balance FROM ledger_rounded
