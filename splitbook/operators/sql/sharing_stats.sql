-- sharing_stats: the report as one DuckDB statement over the layer CTEs.
SELECT expense_type, year_month, min(price) AS min_amount,
       CAST(sign(sum(price_cents)) * ((abs(sum(price_cents)) * 2 + count(price_cents)) // (2 * count(price_cents))) AS DECIMAL(38,0)) * 0.01 AS avg_amount,
       max(price) AS max_amount, sum(price) AS total_amount, count(*) AS no_of_entries
FROM (SELECT *,
        CASE WHEN owed_all THEN 'all-shared'
             WHEN len(lst) = 1 OR (len(lst) = 2 AND list_contains(lst, paid_by)) THEN 'one-on-one-shared'
             ELSE 'semi-shared' END AS expense_type
      FROM (SELECT *, string_split(regexp_replace(regexp_replace(owed_by, '^\[', ''), '\]$', ''), ',') AS lst FROM fact))
GROUP BY ALL
