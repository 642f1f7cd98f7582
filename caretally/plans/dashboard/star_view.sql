SELECT atendimento_id, competencia, year(competencia)::INT AS ano, month(competencia)::INT AS mes,
    cnes_codigo, estabelecimento, cod_procedimento, procedimento, especialidade, complexidade,
    carater_atendimento, categoria_atendimento, quantidade
FROM view_rows
