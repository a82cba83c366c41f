-- weekday_spending: the report as one DuckDB statement over the layer CTEs.
SELECT day_name, month_third, any_value(is_weekend) AS weekend, count(*) AS entries, sum(price) AS spend,
       CAST(sign(sum(price_cents)) * ((abs(sum(price_cents)) * 2 + count(price_cents)) // (2 * count(price_cents))) AS DECIMAL(38,0)) * 0.01 AS avg_price
FROM fact WHERE day_name IS NOT NULL GROUP BY ALL
