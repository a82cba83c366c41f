-- late_arrival_monitor: the report as one DuckDB statement over the layer CTEs.
SELECT CAST(exported_at AS DATE) AS landed_date, count(*) AS rows, count(*) FILTER (WHERE ev IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch(exported_at) - epoch(ev) > 7200) AS late_rows,
       max((epoch(exported_at) - epoch(ev)) / 3600.0) AS max_lateness_hours
FROM (SELECT exported_at, try_strptime(activity_created_at, '%I:%M %p - %d/%m/%y') AS ev FROM activity_docs)
GROUP BY ALL
