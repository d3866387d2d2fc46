-- The five largest payers since as_of minus three months.
SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, ministry) AS INTEGER) AS position, ministry, total_paid
FROM (SELECT ministry, CAST(sum(total_paid) AS DECIMAL(30,2)) AS total_paid FROM gold_ledger
      WHERE month >= DATE '2025-08-15' GROUP BY ministry)
ORDER BY position LIMIT 5
