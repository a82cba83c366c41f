-- spending_spikes: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month, total AS total_spending,
       CAST(sign(s) * ((abs(s) * 2 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS baseline,
       CAST(c * n AS DOUBLE) / s AS ratio
FROM (SELECT username, year_month, total, CAST(total * 100 AS BIGINT) AS c,
             sum(CAST(total * 100 AS BIGINT)) OVER w AS s, count(*) OVER w AS n
      FROM (SELECT username, year_month, sum(price) AS total FROM fact GROUP BY ALL)
      WHERE username IS NOT NULL AND year_month IS NOT NULL AND total IS NOT NULL
      WINDOW w AS (PARTITION BY username ORDER BY year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
WHERE n > 0 AND s > 0 AND c * n > 2 * s
