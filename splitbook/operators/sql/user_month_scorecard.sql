-- user_month_scorecard: the report as one DuckDB statement over the layer CTEs.
SELECT k.username, k.year_month, ms.total_spending, ms.user_monthly_share, ef.entry_count, sb.net_balance,
       ac.activity_count, ac.visits
FROM (SELECT username, year_month FROM ({monthly_spending}) UNION SELECT username, year_month FROM ({symmetric_balances})
      UNION SELECT username, strftime(date, '%Y-%m') FROM s_activities WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31') k
LEFT JOIN (SELECT username, year_month, user_monthly_spending AS total_spending, user_monthly_share FROM ({monthly_share})) ms
  ON ms.username = k.username AND ms.year_month = k.year_month
LEFT JOIN ({entry_frequency}) ef ON ef.username = k.username AND ef.year_month = k.year_month
LEFT JOIN ({symmetric_balances}) sb ON sb.username = k.username AND sb.year_month = k.year_month
LEFT JOIN (SELECT username, strftime(date, '%Y-%m') AS year_month, count(*) AS activity_count,
                  count(*) FILTER (WHERE CASE WHEN position(' ' IN activity) > 0 THEN substring(activity, 1, position(' ' IN activity) - 1) ELSE '' END IN ('opened', 'logged')) AS visits
           FROM s_activities WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31' GROUP BY ALL) ac
  ON ac.username = k.username AND ac.year_month = k.year_month
WHERE k.username IS NOT NULL AND k.year_month IS NOT NULL
