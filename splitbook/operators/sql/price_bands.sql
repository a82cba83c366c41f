-- price_bands: the report as one DuckDB statement over the layer CTEs.
SELECT CASE WHEN price < 100 THEN 'Small' WHEN price < 200 THEN 'Standard' WHEN price < 300 THEN 'Moderate'
            WHEN price < 500 THEN 'Big' ELSE 'Huge' END AS expense_category,
       year, month, week_of_month, count(*) AS expense_count, min(price) AS min_expense,
       CAST(sign(sum(price_cents)) * ((abs(sum(price_cents)) * 20000 + count(price_cents)) // (2 * count(price_cents))) AS DECIMAL(38,0)) * 0.000001 AS average_expense,
       max(price) AS max_expense
FROM fact GROUP BY ALL
