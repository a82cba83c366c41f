-- change_tracking: the report as one DuckDB statement over the layer CTEs.
SELECT paid_by, strftime(entry_created_at, '%Y-%m') AS year_month, count(*) AS entries, count(entry_updated_at) AS edited_entries,
       avg((epoch(entry_updated_at) - epoch(entry_created_at)) / 60.0) AS avg_edit_delay_minutes
FROM s_entries WHERE entry_created_at IS NOT NULL GROUP BY ALL
