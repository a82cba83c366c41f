-- daypart_activity: the report as one DuckDB statement over the layer CTEs.
SELECT username, time_of_the_day, count(*) AS activity_count,
       count(*) FILTER (WHERE verb IN ('opened', 'logged')) AS visit_count,
       count(*) FILTER (WHERE verb = 'created') AS create_count,
       count(*) FILTER (WHERE verb IN ('updated', 'deleted')) AS modification_count,
       count(*) FILTER (WHERE verb IN ('updated', 'deleted')) / count(*) AS modification_ratio
FROM (SELECT *, CASE WHEN position(' ' IN activity) > 0 THEN substring(activity, 1, position(' ' IN activity) - 1) ELSE '' END AS verb,
             CASE WHEN hour(activity_created_at) <= 11 THEN 'Morning' WHEN hour(activity_created_at) <= 17 THEN 'Afternoon' ELSE 'Night' END AS time_of_the_day
      FROM s_activities WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31')
GROUP BY ALL
