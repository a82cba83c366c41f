-- dq_reference: the report as one DuckDB statement over the layer CTEs.
SELECT source, name AS username, count(*) AS occurrences FROM (
  SELECT 'payer' AS source, paid_by AS name FROM s_entries
  UNION ALL SELECT 'participant', trim(x) FROM s_entries,
     unnest(string_split(regexp_replace(regexp_replace(owed_by, '^\[', ''), '\]$', ''), ',')) AS t(x) WHERE trim(x) <> ''
  UNION ALL SELECT 'actor', username FROM s_activities)
WHERE name IS NOT NULL AND name NOT IN (SELECT username FROM s_users WHERE username IS NOT NULL)
GROUP BY ALL
