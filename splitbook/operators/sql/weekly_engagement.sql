-- weekly_engagement: the report as one DuckDB statement over the layer CTEs.
SELECT username, year(date) AS year, month(date) AS month, CAST(ceil(day(date) / 7.0) AS INTEGER) AS week_of_month,
       count(DISTINCT date) AS active_days, count(*) AS activity_count,
       count(*) FILTER (WHERE verb IN ('opened', 'logged')) AS visit_count,
       count(*) FILTER (WHERE verb = 'created') AS create_count,
       count(*) FILTER (WHERE verb IN ('updated', 'deleted')) AS modification_count
FROM (SELECT *, CASE WHEN position(' ' IN activity) > 0 THEN substring(activity, 1, position(' ' IN activity) - 1) ELSE '' END AS verb
      FROM s_activities WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31')
GROUP BY ALL
