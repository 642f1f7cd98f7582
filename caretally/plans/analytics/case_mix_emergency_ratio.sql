WITH attended AS (
    SELECT cnes_codigo, quantidade, if(categoria = 'Emergencia', quantidade, 0) AS emergencies,
        sum(emergencies) OVER same_procedure / sum(quantidade) OVER same_procedure AS emergency_share
    FROM view_rows
    WHERE quantidade > 0
    WINDOW same_procedure AS (PARTITION BY cod_procedimento)
)
SELECT cnes_codigo, sum(quantidade)::BIGINT AS total, sum(emergencies)::BIGINT AS observed,
    sum(quantidade * emergency_share) AS expected, observed / nullif(expected, 0) AS ratio
FROM attended
GROUP BY cnes_codigo
