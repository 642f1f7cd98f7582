SELECT column_name, missing_id, count(*) AS facts, sum(quantidade)::BIGINT AS total,
    min(atendimento_id) AS first_atendimento_id
FROM (
    SELECT 'estabelecimento_id' AS column_name, estabelecimento_id AS missing_id, atendimento_id, quantidade
    FROM fato_atendimento ANTI JOIN dim_estabelecimento USING (estabelecimento_id)
    UNION ALL
    SELECT 'procedimento_id', procedimento_id, atendimento_id, quantidade
    FROM fato_atendimento ANTI JOIN dim_procedimento USING (procedimento_id)
    UNION ALL
    SELECT 'carater_id', carater_id, atendimento_id, quantidade
    FROM fato_atendimento ANTI JOIN dim_carater_atendimento USING (carater_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
