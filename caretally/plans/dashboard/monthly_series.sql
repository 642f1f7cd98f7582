SELECT consulta_id, competencia, categoria_atendimento, sum(quantidade)::BIGINT AS total,
    (row_number() OVER (PARTITION BY consulta_id ORDER BY competencia, categoria_atendimento))::INT AS ordinal
FROM matched_rows
GROUP BY consulta_id, competencia, categoria_atendimento
