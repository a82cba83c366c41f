-- month_restatements: both states are rebuilt for every month on its own.
SELECT m.year_month, entries_at_close, spend_at_close, entries_now, spend_now, late_entries, late_spend,
       spend_now - spend_at_close AS restatement
FROM (
  SELECT year_month,
    count(*) FILTER (state = 'close') AS entries_at_close,
    coalesce(sum(price) FILTER (state = 'close'), 0) AS spend_at_close,
    count(*) FILTER (state = 'now') AS entries_now,
    coalesce(sum(price) FILTER (state = 'now'), 0) AS spend_now,
    count(*) FILTER (state = 'now' AND late) AS late_entries,
    coalesce(sum(price) FILTER (state = 'now' AND late), 0) AS late_spend
  FROM (
    SELECT c.year_month, 'close' AS state, false AS late, v.price
    FROM (SELECT strftime(d, '%Y-%m') AS year_month, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS t
          FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 MONTH) r(d)) c,
    LATERAL (SELECT arg_max(struct_pack(d := date, p := price), exported_at) AS s FROM expense_docs WHERE exported_at <= c.t GROUP BY _id) x,
    LATERAL (SELECT CAST(try_strptime(replace(x.s.d, '''', ''), '%d/%m/%y') AS DATE) AS date,
                    TRY_CAST(trim(replace(x.s.p, '''', '')) AS DECIMAL(10,2)) AS price) v
    WHERE strftime(v.date, '%Y-%m') = c.year_month
    UNION ALL
    SELECT strftime(e.date, '%Y-%m'), 'now', f.first_landed > CAST(date_trunc('month', e.date) + INTERVAL 1 MONTH AS TIMESTAMP), e.price
    FROM s_entries e JOIN (SELECT _id, min(exported_at) AS first_landed FROM expense_docs GROUP BY _id) f USING (_id)
    WHERE e.date IS NOT NULL
  ) GROUP BY year_month
) m
