-- running_balances: the report as one DuckDB statement over the layer CTEs.
SELECT user_a, user_b, year_month, flow, balance,
       CAST(1 + coalesce(sum(ends) OVER (PARTITION BY user_a, user_b ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS cycle
FROM (SELECT *, CASE WHEN balance = 0 OR (lag(balance) OVER (PARTITION BY user_a, user_b ORDER BY year_month) IS NOT NULL
                      AND sign(balance) <> sign(lag(balance) OVER (PARTITION BY user_a, user_b ORDER BY year_month))) THEN 1 ELSE 0 END AS ends
      FROM (SELECT *, sum(flow) OVER (PARTITION BY user_a, user_b ORDER BY year_month ROWS UNBOUNDED PRECEDING) AS balance
            FROM (SELECT least(debtor, creditor) AS user_a, greatest(debtor, creditor) AS user_b, year_month,
                         coalesce(max(CASE WHEN debtor < creditor THEN net_balance END),
                                  -max(CASE WHEN debtor > creditor THEN net_balance END)) AS flow
                  FROM ledger_rounded WHERE year_month IS NOT NULL GROUP BY ALL)))
