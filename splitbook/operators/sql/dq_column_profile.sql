-- dq_column_profile: the report as one DuckDB statement over the layer CTEs.
SELECT 'users' AS table_name, 'username' AS column_name, count(*) AS row_count, count(*) - count(username) AS null_count, count(DISTINCT username) AS distinct_count FROM s_users
UNION ALL
SELECT 'users' AS table_name, 'admin' AS column_name, count(*) AS row_count, count(*) - count(admin) AS null_count, count(DISTINCT admin) AS distinct_count FROM s_users
UNION ALL
SELECT 'users' AS table_name, 'user_created_at' AS column_name, count(*) AS row_count, count(*) - count(user_created_at) AS null_count, count(DISTINCT user_created_at) AS distinct_count FROM s_users
UNION ALL
SELECT 'entries' AS table_name, 'entry_created_at' AS column_name, count(*) AS row_count, count(*) - count(entry_created_at) AS null_count, count(DISTINCT entry_created_at) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'entry_created_by' AS column_name, count(*) AS row_count, count(*) - count(entry_created_by) AS null_count, count(DISTINCT entry_created_by) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS null_count, count(DISTINCT date) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'items' AS column_name, count(*) AS row_count, count(*) - count(items) AS null_count, count(DISTINCT items) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count(notes) AS null_count, count(DISTINCT notes) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'owed_all' AS column_name, count(*) AS row_count, count(*) - count(owed_all) AS null_count, count(DISTINCT owed_all) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'owed_by' AS column_name, count(*) AS row_count, count(*) - count(owed_by) AS null_count, count(DISTINCT owed_by) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'paid_by' AS column_name, count(*) AS row_count, count(*) - count(paid_by) AS null_count, count(DISTINCT paid_by) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'previous_versions' AS column_name, count(*) AS row_count, count(*) - count(previous_versions) AS null_count, count(DISTINCT previous_versions) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) - count(price) AS null_count, count(DISTINCT price) AS distinct_count FROM s_entries
UNION ALL
SELECT 'entries' AS table_name, 'entry_updated_at' AS column_name, count(*) AS row_count, count(*) - count(entry_updated_at) AS null_count, count(DISTINCT entry_updated_at) AS distinct_count FROM s_entries
UNION ALL
SELECT 'activities' AS table_name, 'username' AS column_name, count(*) AS row_count, count(*) - count(username) AS null_count, count(DISTINCT username) AS distinct_count FROM s_activities
UNION ALL
SELECT 'activities' AS table_name, 'activity' AS column_name, count(*) AS row_count, count(*) - count(activity) AS null_count, count(DISTINCT activity) AS distinct_count FROM s_activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_created_at' AS column_name, count(*) AS row_count, count(*) - count(activity_created_at) AS null_count, count(DISTINCT activity_created_at) AS distinct_count FROM s_activities
UNION ALL
SELECT 'activities' AS table_name, 'date' AS column_name, count(*) AS row_count, count(*) - count(date) AS null_count, count(DISTINCT date) AS distinct_count FROM s_activities
