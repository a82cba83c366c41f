-- monthly_spending: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month, CAST(sum(price) AS DECIMAL(18,2)) AS total_spending FROM fact GROUP BY ALL
