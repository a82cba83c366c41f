-- entry_frequency: the report as one DuckDB statement over the layer CTEs.
SELECT username, year_month,
       count(DISTINCT CASE WHEN date IS NOT NULL AND username IS NOT NULL AND items IS NOT NULL AND price IS NOT NULL
                           THEN (date, username, items, price) END) AS entry_count,
       CAST(sign(sum(price_cents)) * ((abs(sum(price_cents)) * 2 + count(price_cents)) // (2 * count(price_cents))) AS DECIMAL(38,0)) * 0.01 AS avg_price,
       CAST(sign(quantile_cont(price_cents, 0.5) ) * floor(abs(quantile_cont(price_cents, 0.5)) + 0.5) AS DECIMAL(38,0)) * 0.01 AS median_price
FROM fact GROUP BY ALL
