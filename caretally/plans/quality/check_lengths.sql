SELECT DISTINCT table_name, column_name, row_id, length(content)::INT AS text_length, max_length
FROM (
    SELECT 'fato_atendimento', atendimento_id, unnest(['complexidade', 'cod_forma_organizacao']),
        unnest([complexidade, cod_forma_organizacao]), unnest([30, 10])
    FROM fato_atendimento
    UNION ALL
    SELECT 'dim_estabelecimento', estabelecimento_id, unnest(['cnes_codigo', 'nome']),
        unnest([cnes_codigo, nome]), unnest([7, 200])
    FROM dim_estabelecimento
    UNION ALL
    SELECT 'dim_procedimento', procedimento_id,
        unnest(['cod_procedimento', 'procedimento', 'cod_grupo', 'grupo', 'cod_subgrupo']),
        unnest([cod_procedimento, procedimento, cod_grupo, grupo, cod_subgrupo]), unnest([10, 250, 2, 150, 4])
    FROM dim_procedimento
    UNION ALL
    SELECT 'dim_carater_atendimento', carater_id,
        unnest(['cod_carater_atendimento', 'carater_atendimento', 'categoria']),
        unnest([cod_carater_atendimento, carater_atendimento, categoria]), unnest([2, 100, 20])
    FROM dim_carater_atendimento
) AS texts (table_name, row_id, column_name, content, max_length)
WHERE length(content) > max_length
