-- settlement_cycles: each debt looks for its pair's next settle-up.
SELECT user_a, user_b, settled_at, CAST(coalesce(sum(n), 0) AS BIGINT) AS shares,
       CAST(coalesce(sign(sum(units)) * ((abs(sum(units)) * 2 + 144403552893600) // (2 * 144403552893600)), 0) AS DECIMAL(38,0)) * 0.01 AS net_owed
FROM (
  SELECT d.user_a, d.user_b, (SELECT min(s."at") FROM settled s WHERE s.user_a = d.user_a AND s.user_b = d.user_b AND s."at" >= d."at") AS settled_at, 1 AS n, d.units
  FROM (
    SELECT least(trim(x.debtor), paid_by) AS user_a, greatest(trim(x.debtor), paid_by) AS user_b, entry_created_at AS "at",
           (CASE WHEN trim(x.debtor) < paid_by THEN 1 ELSE -1 END) * CAST(price_cents AS HUGEINT) * (144403552893600 // n) AS units
    FROM (SELECT *, string_split(regexp_replace(regexp_replace(owed_by, '^\[', ''), '\]$', ''), ',') AS lst, len(lst) AS n FROM fact),
         unnest(lst) AS x(debtor)
    WHERE trim(x.debtor) <> paid_by AND trim(x.debtor) <> '' AND trim(paid_by) <> '' AND price IS NOT NULL AND entry_created_at IS NOT NULL
  ) d
  UNION ALL
  SELECT user_a, user_b, settled."at", 0, NULL FROM settled
)
GROUP BY user_a, user_b, settled_at
