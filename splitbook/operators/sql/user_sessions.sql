-- user_sessions: the report as one DuckDB statement over the layer CTEs.
SELECT username, min(t) AS session_start, max(t) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE verb = 'created') AS creates
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR t > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY username ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT username, activity_created_at AS t,
                   lag(activity_created_at) OVER (PARTITION BY username ORDER BY activity_created_at) AS prev,
                   CASE WHEN position(' ' IN activity) > 0 THEN substring(activity, 1, position(' ' IN activity) - 1) ELSE '' END AS verb
            FROM s_activities WHERE username IS NOT NULL AND activity_created_at IS NOT NULL))
GROUP BY username, sid
