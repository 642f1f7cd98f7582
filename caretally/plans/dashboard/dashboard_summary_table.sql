SELECT competencia, estabelecimento, especialidade, categoria_atendimento, count(*) AS facts,
    sum(quantidade)::BIGINT AS total
FROM view_rows
GROUP BY ALL
