-- spending_shifts: every possible cut of each payer's months is measured from its two lists of amounts.
SELECT username, strftime(first_month + to_months(CAST(k AS INTEGER)), '%Y-%m') AS shift_month,
       CAST(sign(CAST(list_sum(spent[1:k]) * 100 AS HUGEINT)) * ((abs(CAST(list_sum(spent[1:k]) * 100 AS HUGEINT)) * 2 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS mean_before,
       CAST(sign(CAST(list_sum(spent[k+1:]) * 100 AS HUGEINT)) * ((abs(CAST(list_sum(spent[k+1:]) * 100 AS HUGEINT)) * 2 + (len(spent) - k)) // (2 * (len(spent) - k))) AS DECIMAL(38,0)) * 0.01 AS mean_after,
       1 - left_over / (list_var_pop(spent) * len(spent)) AS explained
FROM (
  SELECT *, list_var_pop(spent[1:k]) * k + list_var_pop(spent[k+1:]) * (len(spent) - k) AS left_over
  FROM (
    SELECT username, first_month, list(coalesce(total_spending, 0) ORDER BY m.month) AS spent
    FROM (SELECT username, min(strptime(year_month, '%Y-%m')) AS first_month, max(strptime(year_month, '%Y-%m')) AS last_month
          FROM ({monthly_spending}) WHERE username IS NOT NULL AND year_month IS NOT NULL AND total_spending IS NOT NULL GROUP BY username) u,
         unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS m(month)
         LEFT JOIN (SELECT username AS who, strptime(year_month, '%Y-%m') AS month, total_spending FROM ({monthly_spending})) s
           ON s.who = u.username AND s.month = m.month
    GROUP BY username, first_month
  ), range(3, 400) AS r(k)
  WHERE k <= len(spent) - 3 AND list_min(spent) < list_max(spent)
)
QUALIFY row_number() OVER (PARTITION BY username ORDER BY round(left_over / list_var_pop(spent), 9), k) = 1
