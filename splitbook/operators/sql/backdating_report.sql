-- backdating_report: the report as one DuckDB statement over the layer CTEs.
SELECT entry_created_by, count(*) AS entries, count(*) FILTER (WHERE lag > 0) AS backdated,
       CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS mean_lag_days
FROM (SELECT entry_created_by, datediff('day', date, CAST(entry_created_at AS DATE)) AS lag FROM s_entries
      WHERE date IS NOT NULL AND entry_created_at IS NOT NULL)
GROUP BY ALL
