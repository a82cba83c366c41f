-- sharing_partners: the report as one DuckDB statement over the layer CTEs.
SELECT least(debtor, paid_by) AS user_a, greatest(debtor, paid_by) AS user_b, count(*) AS shared_entries,
  CAST(sign(ab) * ((abs(ab) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01 AS a_owes_b,
  CAST(sign(ba) * ((abs(ba) * 2 + 144403552893600) // (2 * 144403552893600)) AS DECIMAL(38,0)) * 0.01 AS b_owes_a
FROM (SELECT *, sum(CASE WHEN debtor < paid_by THEN units ELSE 0 END) OVER (PARTITION BY least(debtor, paid_by), greatest(debtor, paid_by)) AS ab,
                sum(CASE WHEN debtor > paid_by THEN units ELSE 0 END) OVER (PARTITION BY least(debtor, paid_by), greatest(debtor, paid_by)) AS ba
      FROM shares WHERE share IS NOT NULL AND trim(debtor) <> '' AND trim(paid_by) <> '')
GROUP BY user_a, user_b, ab, ba
