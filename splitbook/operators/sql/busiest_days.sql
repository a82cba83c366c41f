-- busiest_days: the report as one DuckDB statement over the layer CTEs.
SELECT day(date) AS day_of_month, count(*) AS activity_count FROM s_activities
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31' GROUP BY ALL
