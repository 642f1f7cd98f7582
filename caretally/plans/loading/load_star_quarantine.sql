SELECT source_no AS atendimento_id, competencia,
    dense_rank() OVER (ORDER BY first_of_facility) AS estabelecimento_id,
    dense_rank() OVER (ORDER BY first_of_procedure) AS procedimento_id,
    least(cod_carater_atendimento::BIGINT, 7) AS carater_id,
    complexidade, cod_forma_organizacao, quantidade, arquivo_id, linha
FROM (
    SELECT *, min(source_no) OVER (PARTITION BY cnes_codigo) AS first_of_facility,
        min(source_no) OVER (PARTITION BY cod_procedimento) AS first_of_procedure
    FROM sound_rows
)
