-- Monthly execution per ministry.
SELECT month, ministry, execution_pct FROM gold_ledger ORDER BY ministry, month
