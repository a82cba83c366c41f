-- split_shares: the report as one DuckDB statement over the layer CTEs.
SELECT debtor, paid_by, year_month, share FROM shares
