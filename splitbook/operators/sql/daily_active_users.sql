-- daily_active_users: the report as one DuckDB statement over the layer CTEs.
SELECT d.date, count(DISTINCT d.username) AS dau,
       (SELECT count(DISTINCT w.username) FROM s_activities w
        WHERE w.username IS NOT NULL AND w.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) AS wau
FROM s_activities d WHERE d.username IS NOT NULL AND d.date IS NOT NULL GROUP BY d.date
