-- dq_time_order: the report as one DuckDB statement over the layer CTEs.
SELECT 'update_before_creation' AS check_name, count(*) FILTER (WHERE entry_updated_at IS NOT NULL AND entry_created_at IS NOT NULL) AS checked,
       count(*) FILTER (WHERE entry_updated_at < entry_created_at) AS violations FROM s_entries
UNION ALL
SELECT 'entry_before_signup', count(*), count(*) FILTER (WHERE e.entry_created_at < s.signup)
FROM s_entries e JOIN (SELECT username, min(user_created_at) AS signup FROM s_users WHERE username IS NOT NULL AND user_created_at IS NOT NULL GROUP BY 1) s
  ON e.paid_by = s.username WHERE e.entry_created_at IS NOT NULL
UNION ALL
SELECT 'activity_before_signup', count(*), count(*) FILTER (WHERE a.activity_created_at < s.signup)
FROM s_activities a JOIN (SELECT username, min(user_created_at) AS signup FROM s_users WHERE username IS NOT NULL AND user_created_at IS NOT NULL GROUP BY 1) s
  ON a.username = s.username WHERE a.activity_created_at IS NOT NULL
