SELECT *, estabelecimento_id IS NOT NULL AND procedimento_id IS NOT NULL AND carater_id IS NOT NULL AS resolved
FROM (
    SELECT arquivo_id, linha,
        (SELECT min(estabelecimento_id) FROM dim_estabelecimento d
            WHERE d.cnes_codigo = k.cnes_codigo) AS estabelecimento_id,
        (SELECT min(procedimento_id) FROM dim_procedimento d
            WHERE d.cod_procedimento = k.cod_procedimento) AS procedimento_id,
        (SELECT min(carater_id) FROM dim_carater_atendimento d
            WHERE d.cod_carater_atendimento = k.cod_carater_atendimento) AS carater_id
    FROM kept_rows k
)
