-- username_conflicts: the report as one DuckDB statement over the layer CTEs.
SELECT folded_name, list_sort(list(DISTINCT username)) AS variants, count(*) AS documents
FROM (SELECT lower(trim(username)) AS folded_name, username FROM cur_members WHERE username IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT username) >= 2 OR count(*) >= 2
