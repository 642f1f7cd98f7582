WITH reported AS (
    SELECT cnes_codigo, date_trunc('month', competencia)::DATE AS competencia, sum(quantidade)::BIGINT AS total
    FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id)
    GROUP BY 1, 2
),
usual AS (
    SELECT cnes_codigo, median(total::DOUBLE) AS median_total, mad(total::DOUBLE) AS median_deviation
    FROM reported GROUP BY ALL HAVING count(*) >= 12
)
SELECT *, if(total > median_total, 'high', 'low') AS direction
FROM reported JOIN usual USING (cnes_codigo)
WHERE abs(total - median_total) > 5 * median_deviation
