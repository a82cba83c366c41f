-- top_expenses_monthly: the report as one DuckDB statement over the layer CTEs.
SELECT year_month, CAST(rn AS INTEGER) AS rank, paid_by, items, price, date FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY price DESC, entry_created_at ASC NULLS LAST, paid_by, items) AS rn
  FROM (SELECT * FROM fact WHERE price IS NOT NULL AND year_month IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY paid_by, entry_created_at, items, price ORDER BY date) = 1))
WHERE rn <= 10
