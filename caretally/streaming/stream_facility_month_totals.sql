SELECT cnes_codigo, competencia, count(*) AS row_count, sum(quantidade)::BIGINT AS total,
    sum(if(cod_carater_atendimento = '01', quantidade, 0))::BIGINT AS ambulatorial,
    sum(if(cod_carater_atendimento <> '01', quantidade, 0))::BIGINT AS emergencia,
    max(arquivo_id) AS last_arquivo_id
FROM sound_rows
GROUP BY ALL
