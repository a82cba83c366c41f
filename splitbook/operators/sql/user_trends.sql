-- user_trends: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month, ds AS mom_net_spend_change, dc AS mom_net_credited_change, dd AS mom_net_debted_change FROM (
  SELECT username, year_month,
    CAST(sign(spend - lag(spend) OVER w) * ((abs(spend - lag(spend) OVER w) * 2 + 100) // 200) AS DECIMAL(38,0)) * 0.01 AS ds,
    CAST(sign(credit - lag(credit) OVER w) * ((abs(credit - lag(credit) OVER w) * 2 + 100) // 200) AS DECIMAL(38,0)) * 0.01 AS dc,
    CAST(sign(debt - lag(debt) OVER w) * ((abs(debt - lag(debt) OVER w) * 2 + 100) // 200) AS DECIMAL(38,0)) * 0.01 AS dd
  FROM (SELECT s.username, s.year_month, s.spend, coalesce(c.credit, 0) AS credit, coalesce(c.debt, 0) AS debt
        FROM (SELECT username, year_month, sum(price_cents) AS spend FROM fact GROUP BY ALL) s
        LEFT JOIN (SELECT creditor, year_month,
                          sum(CASE WHEN net_balance > 0 THEN CAST(net_balance * 100 AS BIGINT) END) AS credit,
                          sum(CASE WHEN net_balance < 0 THEN CAST(net_balance * 100 AS BIGINT) END) AS debt
                   FROM ledger_rounded GROUP BY ALL) c
          ON c.creditor = s.username AND c.year_month = s.year_month)
  WINDOW w AS (PARTITION BY username ORDER BY year_month ASC NULLS FIRST))
WHERE ds IS NOT NULL
