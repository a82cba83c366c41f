-- payer_totals: the report as one DuckDB statement over the layer CTEs.
SELECT username, CAST(coalesce(p, 0) * 0.01 AS DECIMAL(18,2)) AS total_paid, coalesce(n, 0) AS paid_entries,
       CAST(coalesce(b, 0) * 0.01 AS DECIMAL(18,2)) AS net_balance, coalesce(b, 0) > 0 AS is_creditor
FROM (SELECT username, sum(price_cents) AS p, count(price_cents) AS n FROM fact WHERE username IS NOT NULL GROUP BY 1) f
FULL JOIN (SELECT username, sum(CAST(net_balance * 100 AS BIGINT)) AS b FROM ({symmetric_balances}) WHERE username IS NOT NULL GROUP BY 1) s
USING (username)
