-- entry_parse_quarantine: the report as one DuckDB statement over the layer CTEs.
SELECT b._id, f.field, f.raw_value FROM b_entries b JOIN s_entries s USING (_id),
  unnest([
    {'field': 'entry_created_at', 'raw_value': b.entry_created_at, 'bad': b.entry_created_at <> '' AND s.entry_created_at IS NULL},
    {'field': 'date', 'raw_value': b.date, 'bad': b.date <> '' AND s.date IS NULL},
    {'field': 'price', 'raw_value': b.price, 'bad': (b.price <> '' AND s.price IS NULL) OR coalesce(s.price < 0, false)},
    {'field': 'updated_at', 'raw_value': b.updated_at, 'bad': b.updated_at <> '' AND s.entry_updated_at IS NULL}]) AS t(f)
WHERE f.bad
