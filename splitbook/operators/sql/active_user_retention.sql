-- active_user_retention: the report as one DuckDB statement over the layer CTEs.
SELECT strftime(m.m, '%Y-%m') AS year_month, count(*) AS active_users, count(n.username) AS retained_users,
       CASE WHEN m.m < (SELECT max(date_trunc('month', date)) FROM s_activities WHERE username IS NOT NULL AND date IS NOT NULL)
            THEN count(n.username) / count(*) END AS retention_rate
FROM (SELECT DISTINCT username, date_trunc('month', date) AS m FROM s_activities WHERE username IS NOT NULL AND date IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT username, date_trunc('month', date) AS m FROM s_activities WHERE username IS NOT NULL AND date IS NOT NULL) n
  ON n.username = m.username AND n.m = m.m + INTERVAL 1 MONTH
GROUP BY m.m
