-- Four sums and three stage ratios per ministry and month.
WITH m AS (
    SELECT ministry, month, CAST(sum(committed) AS DECIMAL(30,2)) AS committed, CAST(sum(settled) AS DECIMAL(30,2)) AS settled, CAST(sum(paid) AS DECIMAL(30,2)) AS paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS carryover
    FROM silver_ledger GROUP BY ministry, month
), me AS (
    SELECT *, CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS execution_pct, CAST(CAST((sign((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS settlement_pct,
           CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS payment_pct FROM m
)
SELECT * FROM me
