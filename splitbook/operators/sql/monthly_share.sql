-- monthly_share: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month, total AS user_monthly_spending, mt AS monthly_total_combined,
       CASE WHEN mt IS NULL OR mt = 0 OR total IS NULL THEN NULL
            ELSE CAST(sign(total * mt) * ((abs(CAST(total * 100 AS HUGEINT)) * 20000 + abs(CAST(mt * 100 AS HUGEINT)))
                      // (abs(CAST(mt * 100 AS HUGEINT)) * 2)) AS DECIMAL(38,0)) * 0.01 END
         AS user_monthly_share
FROM (SELECT *, sum(total) OVER (PARTITION BY year_month) AS mt
      FROM (SELECT username, year_month, sum(price) AS total FROM fact GROUP BY ALL))
