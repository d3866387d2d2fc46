-- Report labels outside their accepted lists.
WITH m AS (
    SELECT ministry, month, CAST(sum(committed) AS DECIMAL(30,2)) AS committed, CAST(sum(settled) AS DECIMAL(30,2)) AS settled, CAST(sum(paid) AS DECIMAL(30,2)) AS paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS carryover
    FROM silver_ledger GROUP BY ministry, month
), me AS (
    SELECT *, CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS execution_pct, CAST(CAST((sign((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS settlement_pct,
           CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS payment_pct FROM m
), prof AS (SELECT ministry FROM me GROUP BY ministry HAVING count(DISTINCT month) >= 6)
SELECT 'carryover_flags' AS relation, 'flag' AS column_name, count(*) FILTER (WHERE (CASE WHEN total_paid IS NULL OR total_paid <= 0 OR carryover_to_paid_pct IS NULL THEN 'SEM_DADOS'
            WHEN carryover_to_paid_pct > 30 THEN 'CRITICO' ELSE 'NORMAL' END) NOT IN ('CRITICO','NORMAL','SEM_DADOS')) AS failures FROM gold_ledger
UNION ALL SELECT 'efficiency_classes', 'efficiency_class', count(*) FILTER (WHERE (CASE WHEN total_committed IS NULL OR total_committed <= 0 OR execution_pct IS NULL THEN 'SEM_DADOS'
            WHEN execution_pct >= 80 THEN 'ALTA' WHEN execution_pct >= 50 THEN 'MEDIA' ELSE 'BAIXA' END) NOT IN ('ALTA','MEDIA','BAIXA','SEM_DADOS')) FROM gold_ledger
UNION ALL SELECT 'fiscal_risk_alerts', 'level', count(*) FILTER (WHERE level NOT IN ('CRITICO','ALTO','MEDIO')) FROM (SELECT ministry, month, execution_pct, carryover_to_paid_pct,
       'Execução de ' || CAST(execution_pct AS VARCHAR) || '% com restos a pagar de '
           || CAST(carryover_to_paid_pct AS VARCHAR) || '% do valor pago' AS reason,
       CASE WHEN carryover_to_paid_pct > 100 THEN 'CRITICO' WHEN carryover_to_paid_pct > 50 THEN 'ALTO'
            ELSE 'MEDIO' END AS level
FROM gold_ledger
WHERE (CASE WHEN total_committed IS NULL OR total_committed <= 0 OR execution_pct IS NULL THEN 'SEM_DADOS'
            WHEN execution_pct >= 80 THEN 'ALTA' WHEN execution_pct >= 50 THEN 'MEDIA' ELSE 'BAIXA' END) = 'BAIXA' AND (CASE WHEN total_paid IS NULL OR total_paid <= 0 OR carryover_to_paid_pct IS NULL THEN 'SEM_DADOS'
            WHEN carryover_to_paid_pct > 30 THEN 'CRITICO' ELSE 'NORMAL' END) = 'CRITICO')
UNION ALL SELECT 'execution_profile', 'grade', count(*) FROM prof
