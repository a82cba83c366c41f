-- hourly_activity_profile: the report as one DuckDB statement over the layer CTEs.
SELECT dayofweek(activity_created_at) + 1 AS day_of_week, hour(activity_created_at) AS hour, count(*) AS activity_count,
       count(DISTINCT username) AS unique_users, count(*) / sum(count(*)) OVER () AS share
FROM s_activities WHERE activity_created_at IS NOT NULL GROUP BY ALL
