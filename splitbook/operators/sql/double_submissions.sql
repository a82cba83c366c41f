-- double_submissions: the report as one DuckDB statement over the layer CTEs.
SELECT min(_id) AS keep_id, count(*) AS copies, any_value(paid_by) AS paid_by, any_value(entry_created_at) AS entry_created_at,
       any_value(items) AS items
FROM cur_expenses
GROUP BY entry_created_at, entry_created_by, date, items, notes, owed_all, owed_by, paid_by, previous_versions, price, updated_at
HAVING count(*) >= 2
