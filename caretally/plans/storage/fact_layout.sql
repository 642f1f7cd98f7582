SELECT column_name, coalesce(content, 'none') AS key_value, count(*) AS facts, sum(quantidade)::BIGINT AS total
FROM (
    SELECT unnest(['competencia', 'estabelecimento_id', 'carater_id']) AS column_name,
        unnest([competencia::VARCHAR, estabelecimento_id::VARCHAR, carater_id::VARCHAR]) AS content, quantidade
    FROM fato_atendimento
)
GROUP BY ALL
