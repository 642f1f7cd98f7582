SELECT competencia, estabelecimento_id, procedimento_id, carater_id, complexidade, cod_forma_organizacao,
    count(*) AS facts, count(DISTINCT atendimento_id) AS distinct_ids, sum(quantidade)::BIGINT AS total,
    min(atendimento_id) AS first_atendimento_id
FROM fato_atendimento
GROUP BY ALL
HAVING count(*) > 1
