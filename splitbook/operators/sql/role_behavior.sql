-- role_behavior: the report as one DuckDB statement over the layer CTEs.
SELECT role, count(DISTINCT username) AS users, count(*) AS activity_count,
       count(*) FILTER (WHERE verb IN ('opened', 'logged')) AS visit_count,
       count(*) FILTER (WHERE verb = 'created') AS create_count,
       count(*) FILTER (WHERE verb IN ('updated', 'deleted')) AS modification_count,
       count(*) / count(DISTINCT username) AS per_user_activity
FROM (SELECT a.*, CASE WHEN a.username IN (SELECT username FROM s_users WHERE admin) THEN 'admin' ELSE 'member' END AS role,
             CASE WHEN position(' ' IN activity) > 0 THEN substring(activity, 1, position(' ' IN activity) - 1) ELSE '' END AS verb
      FROM s_activities a WHERE a.username IS NOT NULL)
GROUP BY ALL
