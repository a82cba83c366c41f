-- activity_peaks: the report as one DuckDB statement over the layer CTEs.
SELECT date, strftime(date, '%A') AS day_name, count(*) AS activity_count, count(DISTINCT username) AS unique_users,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS peak_rank
FROM s_activities WHERE date IS NOT NULL GROUP BY date
