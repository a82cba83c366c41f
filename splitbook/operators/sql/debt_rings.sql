-- debt_rings: joins along the debts, starting with the smallest name.
SELECT [a.debtor, b.debtor, c.debtor] AS members, least(a.amount, b.amount, c.amount) AS amount
FROM owing a JOIN owing b ON b.debtor = a.creditor JOIN owing c ON c.debtor = b.creditor AND c.creditor = a.debtor
WHERE a.debtor < b.debtor AND a.debtor < c.debtor
UNION ALL
SELECT [a.debtor, b.debtor, c.debtor, d.debtor], least(a.amount, b.amount, c.amount, d.amount)
FROM owing a JOIN owing b ON b.debtor = a.creditor JOIN owing c ON c.debtor = b.creditor
  JOIN owing d ON d.debtor = c.creditor AND d.creditor = a.debtor
WHERE a.debtor < b.debtor AND a.debtor < c.debtor AND a.debtor < d.debtor AND c.debtor <> a.debtor AND d.debtor <> b.debtor
