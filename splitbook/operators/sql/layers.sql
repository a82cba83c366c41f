-- Bronze, silver and the wide fact over the raw document tables, as DuckDB CTEs.
-- Views member_docs, expense_docs, activity_docs and dq_rules must exist.
WITH
cur_members AS (
  SELECT * FROM member_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC) = 1
),
cur_expenses AS (
  SELECT * FROM expense_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC) = 1
),
cur_activities AS (
  SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC) = 1
),
b_users AS (
  SELECT
    CASE WHEN admin THEN 'True' ELSE '' END AS admin,
    replace(coalesce(user_created_at, ''), '''', '') AS user_created_at,
    replace(coalesce(username, ''), '''', '') AS username
  FROM cur_members
),
b_entries AS (
  SELECT
    _id,
    replace(coalesce(entry_created_at, ''), '''', '') AS entry_created_at,
    replace(coalesce(entry_created_by, ''), '''', '') AS entry_created_by,
    replace(coalesce(date, ''), '''', '') AS date,
    replace(coalesce(items, ''), '''', '') AS items,
    replace(coalesce(notes, ''), '''', '') AS notes,
    CASE WHEN owed_all THEN 'True' ELSE '' END AS owed_all,
    replace(CASE WHEN owed_by IS NULL OR len(owed_by) = 0 THEN ''
                 ELSE '[' || array_to_string(list_transform(owed_by, lambda t: CASE
        WHEN t IS NULL THEN 'None'
        WHEN contains(t, '''') AND NOT contains(t, '"') THEN '"' || array_to_string(list_transform(string_split(t, ''), lambda c: CASE
          WHEN c = chr(92) THEN chr(92) || chr(92)
          WHEN c = chr(10) THEN chr(92) || 'n'
          WHEN c = chr(13) THEN chr(92) || 'r'
          WHEN c = chr(9) THEN chr(92) || 't'
          WHEN c = '''' AND contains(t, '"') THEN chr(92)
          WHEN c <> ' ' AND regexp_matches(c, '[\p{C}\p{Z}]') THEN chr(92) ||
            CASE WHEN unicode(c) < 256 THEN 'x' || printf('%02x', unicode(c))
                 WHEN unicode(c) < 65536 THEN 'u' || printf('%04x', unicode(c))
                 ELSE 'U' || printf('%08x', unicode(c)) END
          ELSE c END), '') || '"'
        ELSE array_to_string(list_transform(string_split(t, ''), lambda c: CASE
          WHEN c = chr(92) THEN chr(92) || chr(92)
          WHEN c = chr(10) THEN chr(92) || 'n'
          WHEN c = chr(13) THEN chr(92) || 'r'
          WHEN c = chr(9) THEN chr(92) || 't'
          WHEN c = '''' AND contains(t, '"') THEN chr(92)
          WHEN c <> ' ' AND regexp_matches(c, '[\p{C}\p{Z}]') THEN chr(92) ||
            CASE WHEN unicode(c) < 256 THEN 'x' || printf('%02x', unicode(c))
                 WHEN unicode(c) < 65536 THEN 'u' || printf('%04x', unicode(c))
                 ELSE 'U' || printf('%08x', unicode(c)) END
          ELSE c END), '') END), ', ') || ']' END, '''', '') AS owed_by,
    replace(coalesce(paid_by, ''), '''', '') AS paid_by,
    replace(CASE WHEN previous_versions IS NULL OR len(previous_versions) = 0 THEN ''
                 ELSE '[' || array_to_string(list_transform(previous_versions, lambda v: '{' || array_to_string(list_transform(
                        list_zip(['items: ', 'price: ', 'paid_by: ', 'edited_at: '], list_transform([v.items, v.price, v.paid_by, v.edited_at], lambda t: CASE
        WHEN t IS NULL THEN 'None'
        WHEN contains(t, '''') AND NOT contains(t, '"') THEN '"' || array_to_string(list_transform(string_split(t, ''), lambda c: CASE
          WHEN c = chr(92) THEN chr(92) || chr(92)
          WHEN c = chr(10) THEN chr(92) || 'n'
          WHEN c = chr(13) THEN chr(92) || 'r'
          WHEN c = chr(9) THEN chr(92) || 't'
          WHEN c = '''' AND contains(t, '"') THEN chr(92)
          WHEN c <> ' ' AND regexp_matches(c, '[\p{C}\p{Z}]') THEN chr(92) ||
            CASE WHEN unicode(c) < 256 THEN 'x' || printf('%02x', unicode(c))
                 WHEN unicode(c) < 65536 THEN 'u' || printf('%04x', unicode(c))
                 ELSE 'U' || printf('%08x', unicode(c)) END
          ELSE c END), '') || '"'
        ELSE array_to_string(list_transform(string_split(t, ''), lambda c: CASE
          WHEN c = chr(92) THEN chr(92) || chr(92)
          WHEN c = chr(10) THEN chr(92) || 'n'
          WHEN c = chr(13) THEN chr(92) || 'r'
          WHEN c = chr(9) THEN chr(92) || 't'
          WHEN c = '''' AND contains(t, '"') THEN chr(92)
          WHEN c <> ' ' AND regexp_matches(c, '[\p{C}\p{Z}]') THEN chr(92) ||
            CASE WHEN unicode(c) < 256 THEN 'x' || printf('%02x', unicode(c))
                 WHEN unicode(c) < 65536 THEN 'u' || printf('%04x', unicode(c))
                 ELSE 'U' || printf('%08x', unicode(c)) END
          ELSE c END), '') END)),
                        lambda z: z[1] || z[2]), ', ') || '}'), ', ') || ']' END, '''', '') AS previous_versions,
    replace(coalesce(price, ''), '''', '') AS price,
    replace(coalesce(updated_at, ''), '''', '') AS updated_at
  FROM cur_expenses
),
b_activities AS (
  SELECT
    replace(coalesce(activity, ''), '''', '') AS activity,
    replace(coalesce(activity_created_at, ''), '''', '') AS activity_created_at,
    replace(coalesce(date, ''), '''', '') AS date,
    replace(coalesce(username, ''), '''', '') AS username
  FROM cur_activities
),
s_users AS (
  SELECT username,
         CASE WHEN admin = '' THEN false WHEN admin = 'True' THEN true ELSE NULL END AS admin,
         try_strptime(user_created_at, '%d/%m/%y %I:%M %p') AS user_created_at
  FROM b_users
),
s_entries AS (
  SELECT
    _id,
    try_strptime(entry_created_at, '%I:%M %p - %d/%m/%y') AS entry_created_at,
    entry_created_by,
    CAST(try_strptime(date, '%d/%m/%y') AS DATE) AS date,
    items, notes,
    CASE WHEN owed_all = 'True' THEN true WHEN owed_all = '' THEN NULL ELSE TRY_CAST(owed_all AS BOOLEAN) END AS owed_all,
    owed_by, paid_by, previous_versions,
    TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price,
    CASE WHEN regexp_matches(updated_at, '\d{1,2}:\d{2} [AP]M - \d{1,2}/\d{1,2}/\d{2}')
         THEN try_strptime(updated_at, '%I:%M %p - %d/%m/%y')
         ELSE try_strptime(updated_at || ' 12:00 AM', '%d/%m/%y %I:%M %p') END AS entry_updated_at
  FROM b_entries
),
s_activities AS (
  SELECT DISTINCT username, activity,
         try_strptime(activity_created_at, '%I:%M %p - %d/%m/%y') AS activity_created_at,
         CAST(try_strptime(date, '%d/%m/%y') AS DATE) AS date
  FROM b_activities
),
a_keyed AS (
  SELECT *, lower(trim(substring(activity, position('for' IN activity) + 4, length(activity)))) AS subject_key
  FROM s_activities
),
e_keyed AS (
  SELECT *, lower(trim(items)) AS items_key FROM s_entries
),
log_start AS (
  SELECT coalesce(min(date), DATE '2024-09-01') AS d FROM s_activities
),
linked AS (
  SELECT e.date, e.items, e.paid_by, e.notes, e.price, e.owed_all, e.owed_by, e.previous_versions,
         e.entry_updated_at, e.entry_created_at, a.activity, a.activity_created_at
  FROM e_keyed e JOIN a_keyed a
    ON e.entry_updated_at = a.activity_created_at AND e.paid_by = a.username AND e.items_key = a.subject_key
  WHERE e.entry_updated_at IS NOT NULL AND a.activity ILIKE '%updated%'
  UNION ALL
  SELECT e.date, e.items, e.paid_by, e.notes, e.price, e.owed_all, e.owed_by, e.previous_versions,
         e.entry_updated_at, e.entry_created_at, a.activity, a.activity_created_at
  FROM e_keyed e JOIN a_keyed a
    ON e.entry_created_at = a.activity_created_at AND e.paid_by = a.username AND e.items_key = a.subject_key
  WHERE e.entry_updated_at IS NULL AND a.activity ILIKE '%created%'
  UNION ALL
  SELECT e.date, e.items, e.paid_by, e.notes, e.price, e.owed_all, e.owed_by, e.previous_versions,
         e.entry_updated_at, e.entry_created_at, a.activity, a.activity_created_at
  FROM e_keyed e LEFT JOIN a_keyed a
    ON e.entry_created_at = a.activity_created_at AND e.paid_by = a.username AND e.items_key = a.subject_key
  WHERE e.date < (SELECT d FROM log_start)
),
fact0 AS (
  SELECT DISTINCT u.username, l.*, u.admin, u.user_created_at
  FROM linked l LEFT JOIN s_users u ON u.username = l.paid_by
),
fact AS (
  SELECT f.*,
    CASE WHEN inside THEN day(f.date) END AS day_of_month,
    CASE WHEN inside THEN dayofweek(f.date) + 1 END AS day_of_week,
    CASE WHEN inside THEN CAST(ceil(day(f.date) / 7.0) AS INTEGER) END AS week_of_month,
    CASE WHEN inside THEN weekofyear(f.date) END AS week_of_year,
    CASE WHEN inside THEN month(f.date) END AS month,
    CASE WHEN inside THEN quarter(f.date) END AS quarter,
    CASE WHEN inside THEN year(f.date) END AS year,
    CASE WHEN inside THEN dayofyear(f.date) END AS day_of_year,
    CASE WHEN inside THEN day(last_day(f.date)) END AS days_in_month,
    CASE WHEN inside THEN strftime(f.date, '%A') END AS day_name,
    CASE WHEN inside THEN strftime(f.date, '%a') END AS day_short_name,
    CASE WHEN inside THEN strftime(f.date, '%B') END AS month_name,
    CASE WHEN inside THEN strftime(f.date, '%b') END AS month_short_name,
    CASE WHEN inside THEN strftime(f.date, '%Y-%m') END AS year_month,
    CASE WHEN inside THEN year(f.date) || '-Q' || quarter(f.date) END AS year_quarter,
    CASE WHEN inside THEN CASE WHEN day(f.date) <= 10 THEN 'First' WHEN day(f.date) <= 20 THEN 'Second' ELSE 'Third' END END AS month_third,
    CASE WHEN inside THEN date_trunc('month', f.date)::DATE END AS first_day_of_month,
    CASE WHEN inside THEN last_day(f.date) END AS last_day_of_month,
    CASE WHEN inside THEN dayofweek(f.date) IN (0, 6) END AS is_weekend,
    CASE WHEN inside THEN (year(f.date) % 4 = 0 AND year(f.date) % 100 <> 0) OR year(f.date) % 400 = 0 END AS is_leap_year,
    CASE WHEN inside THEN day(f.date) = 1 END AS is_first_day_of_month,
    CASE WHEN inside THEN f.date = last_day(f.date) END AS is_last_day_of_month,
    CAST(round(f.price * 100) AS BIGINT) AS price_cents
  FROM (SELECT *, date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31' AS inside FROM fact0) f
),
shares AS (
  SELECT trim(d.debtor) AS debtor, s.paid_by, s.year_month, CAST(s.price AS DOUBLE) / s.n AS share,
         CAST(s.price_cents AS HUGEINT) * (144403552893600 // s.n) AS units
  FROM (SELECT paid_by, year_month, price, price_cents,
               string_split(regexp_replace(regexp_replace(owed_by, '^\[', ''), '\]$', ''), ',') AS lst,
               len(string_split(regexp_replace(regexp_replace(owed_by, '^\[', ''), '\]$', ''), ',')) AS n
        FROM fact WHERE owed_by IS NOT NULL) s,
       unnest(s.lst) AS d(debtor)
  WHERE trim(d.debtor) <> s.paid_by
),
edges AS (
  SELECT debtor, paid_by AS creditor, year_month, sum(units) AS units
  FROM shares WHERE debtor <> paid_by GROUP BY ALL
),
ledger AS (
  SELECT l.debtor, l.creditor, l.year_month,
         CASE WHEN r.debtor IS NULL OR r.units IS NULL THEN l.units
              WHEN l.units IS NULL THEN -r.units
              ELSE l.units - r.units END AS net_units
  FROM edges l LEFT JOIN edges r
    ON l.year_month = r.year_month AND l.debtor = r.creditor AND l.creditor = r.debtor
),
ledger_rounded AS (
  SELECT debtor, creditor, year_month,
         CAST(sign(net_units) * ((abs(net_units) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01
           AS net_balance
  FROM ledger
),
settled AS (
  SELECT DISTINCT least(username, name) AS user_a, greatest(username, name) AS user_b, activity_created_at AS at
  FROM (SELECT *, substring(activity, 17) AS name FROM s_activities WHERE starts_with(activity, 'settled up with '))
  WHERE trim(name) <> '' AND trim(username) <> '' AND name <> username AND activity_created_at IS NOT NULL
),
owing AS (
  SELECT CASE WHEN cents > 0 THEN a ELSE b END AS debtor, CASE WHEN cents > 0 THEN b ELSE a END AS creditor, abs(cents) * 0.01 AS amount
  FROM (SELECT a, b, CAST(sign(sum(units)) * ((abs(sum(units)) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) AS cents
        FROM (SELECT least(debtor, paid_by) AS a, greatest(debtor, paid_by) AS b, CASE WHEN debtor < paid_by THEN units ELSE -units END AS units
              FROM shares WHERE units IS NOT NULL AND trim(debtor) <> '' AND trim(paid_by) <> '')
        GROUP BY a, b)
  WHERE cents <> 0
)
