SELECT competencia, categoria_atendimento, sum(quantidade)::BIGINT AS total
FROM view_rows GROUP BY ALL ORDER BY ALL
