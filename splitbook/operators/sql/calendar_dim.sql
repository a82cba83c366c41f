-- calendar_dim: the report as one DuckDB statement over the layer CTEs.
SELECT date, day(date) AS day_of_month, dayofweek(date) + 1 AS day_of_week, CAST(ceil(day(date) / 7.0) AS INTEGER) AS week_of_month,
  weekofyear(date) AS week_of_year, month(date) AS month, quarter(date) AS quarter, year(date) AS year, dayofyear(date) AS day_of_year,
  day(last_day(date)) AS days_in_month, strftime(date, '%A') AS day_name, strftime(date, '%a') AS day_short_name,
  strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_short_name, strftime(date, '%Y-%m') AS year_month,
  year(date) || '-Q' || quarter(date) AS year_quarter,
  CASE WHEN day(date) <= 10 THEN 'First' WHEN day(date) <= 20 THEN 'Second' ELSE 'Third' END AS month_third,
  date_trunc('month', date)::DATE AS first_day_of_month, last_day(date) AS last_day_of_month,
  dayofweek(date) IN (0, 6) AS is_weekend, (year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0 AS is_leap_year,
  day(date) = 1 AS is_first_day_of_month, date = last_day(date) AS is_last_day_of_month
FROM (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2040-01-01', INTERVAL 1 DAY) t(d))
