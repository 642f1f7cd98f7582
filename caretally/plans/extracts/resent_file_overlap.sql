WITH records AS (
    SELECT arquivo_id, [ano_mes, estabelecimento_cnes, complexidade, cod_grupo, grupo, cod_subgrupo,
        cod_procedimento, procedimento, quantidade, cod_carater_atendimento, carater_atendimento,
        cod_forma_organizacao] AS record, count(*) AS copies
    FROM extrato_atendimento GROUP BY ALL
),
pairs AS (
    SELECT a.arquivo_id AS earlier_id, b.arquivo_id AS later_id, count(*) AS shared_records,
        sum(least(a.copies, b.copies))::BIGINT AS shared_rows
    FROM records a JOIN records b ON a.record IS NOT DISTINCT FROM b.record AND a.arquivo_id < b.arquivo_id
    GROUP BY ALL
)
SELECT *, shared_rows / (SELECT count(*) FROM extrato_atendimento WHERE arquivo_id = later_id) AS later_share
FROM pairs
