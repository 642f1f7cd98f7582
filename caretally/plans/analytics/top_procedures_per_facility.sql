SELECT cnes_codigo,
    (row_number() OVER (PARTITION BY cnes_codigo ORDER BY total DESC, cod_procedimento))::INT AS rank_no,
    cod_procedimento, total, total / nullif(sum(total) OVER (PARTITION BY cnes_codigo), 0) AS facility_share
FROM (
    SELECT cnes_codigo, cod_procedimento, sum(quantidade)::BIGINT AS total
    FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id) JOIN dim_procedimento USING (procedimento_id)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
