-- bronze_length_quarantine: the report as one DuckDB statement over the layer CTEs.
SELECT _id, field, CAST(len AS INTEGER) AS length FROM (
  SELECT _id, unnest([
    {'field': 'entry_created_at', 'len': length(entry_created_at), 'lim': 25},
    {'field': 'entry_created_by', 'len': length(entry_created_by), 'lim': 25},
    {'field': 'date', 'len': length(date), 'lim': 25},
    {'field': 'items', 'len': length(items), 'lim': 100},
    {'field': 'notes', 'len': length(notes), 'lim': 250},
    {'field': 'owed_all', 'len': length(owed_all), 'lim': 25},
    {'field': 'owed_by', 'len': length(owed_by), 'lim': 100},
    {'field': 'paid_by', 'len': length(paid_by), 'lim': 25},
    {'field': 'previous_versions', 'len': length(previous_versions), 'lim': 2500},
    {'field': 'price', 'len': length(price), 'lim': 25},
    {'field': 'updated_at', 'len': length(updated_at), 'lim': 25}], recursive := true)
  FROM b_entries)
WHERE len > lim
