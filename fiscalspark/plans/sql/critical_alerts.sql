-- Agency-months with carryover above a quarter of commitments.
WITH g AS (
    SELECT ministry, agency, month, CAST(sum(committed) AS DECIMAL(30,2)) AS committed, CAST(sum(carryover) AS DECIMAL(30,2)) AS carryover,
           count(*) FILTER (WHERE committed < 0) AS negative_commitments
    FROM silver_ledger GROUP BY ministry, agency, month
), p AS (SELECT *, CAST(CAST((sign((sign(CAST((carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS carryover_pct FROM g)
SELECT ministry, agency, month, committed, carryover, carryover_pct, negative_commitments,
       CASE WHEN carryover_pct > 100 THEN '🚨 CRÍTICO ABSOLUTO' WHEN carryover_pct > 50 THEN '🔴 ALERTA MÁXIMO'
            ELSE '🟠 ALERTA MODERADO' END AS severity,
       CASE WHEN carryover_pct > 100 THEN 'Revisão urgente: restos maiores que empenhos'
            WHEN carryover_pct > 50 THEN 'Necessário plano de quitação imediato'
            ELSE 'Acompanhamento semanal obrigatório' END AS action,
       CAST(rank() OVER (ORDER BY carryover_pct DESC) AS INTEGER) AS severity_rank
FROM p WHERE carryover_pct > 25 AND committed <> 0
