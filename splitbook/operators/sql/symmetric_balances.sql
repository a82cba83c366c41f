-- symmetric_balances: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month,
  CAST(sign(o) * ((abs(o) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01 AS owed_to_user,
  CAST(sign(w) * ((abs(w) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01 AS user_owes,
  CAST(sign(o - w) * ((abs(o - w) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01 AS net_balance
FROM (SELECT username, year_month, sum(o) AS o, sum(w) AS w FROM (
        SELECT paid_by AS username, year_month, units AS o, CAST(0 AS HUGEINT) AS w FROM shares WHERE year_month IS NOT NULL AND share IS NOT NULL
        UNION ALL
        SELECT debtor, year_month, CAST(0 AS HUGEINT), units FROM shares WHERE year_month IS NOT NULL AND share IS NOT NULL)
      GROUP BY ALL)
