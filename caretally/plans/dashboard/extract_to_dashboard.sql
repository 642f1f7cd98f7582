SELECT estabelecimento, especialidade, competencia, categoria_atendimento, sum(quantidade)::BIGINT AS total
FROM sound_rows
GROUP BY ALL
