-- Gold ministries absent from Silver.
SELECT ministry, count(*) AS gold_rows FROM gold_ledger
WHERE ministry IS NOT NULL AND ministry NOT IN (SELECT ministry FROM silver_ledger WHERE ministry IS NOT NULL)
GROUP BY ministry
