SELECT atendimento_id, competencia, year(competencia)::INT AS ano, month(competencia)::INT AS mes
FROM view_rows
