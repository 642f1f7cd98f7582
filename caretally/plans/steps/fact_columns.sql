SELECT competencia, min(estabelecimento_id) AS estabelecimento_id,
    min(procedimento_id) AS procedimento_id, min(carater_id) AS carater_id, complexidade,
    cod_forma_organizacao, quantidade
FROM kept_rows
LEFT JOIN dim_estabelecimento USING (cnes_codigo)
LEFT JOIN dim_procedimento USING (cod_procedimento)
LEFT JOIN dim_carater_atendimento USING (cod_carater_atendimento)
GROUP BY arquivo_id, linha, competencia, complexidade, cod_forma_organizacao, quantidade
