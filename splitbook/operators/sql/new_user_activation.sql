-- new_user_activation: the report as one DuckDB statement over the layer CTEs.
SELECT strftime(s.signup, '%Y-%m') AS signup_month, count(*) AS signups,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s_activities a WHERE a.username = s.username
                         AND a.activity_created_at BETWEEN s.signup AND s.signup + INTERVAL 30 DAY)) AS active_30d,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s_entries e WHERE e.paid_by = s.username
                         AND e.entry_created_at BETWEEN s.signup AND s.signup + INTERVAL 30 DAY)) AS paid_30d
FROM (SELECT username, min(user_created_at) AS signup FROM s_users
      WHERE username IS NOT NULL AND user_created_at IS NOT NULL GROUP BY 1) s
GROUP BY 1
