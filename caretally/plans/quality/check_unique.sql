SELECT *, count(*) AS copies
FROM (
    SELECT 'fato_atendimento', 'atendimento_id', atendimento_id::VARCHAR FROM fato_atendimento
    UNION ALL SELECT 'dim_estabelecimento', 'estabelecimento_id', estabelecimento_id::VARCHAR FROM dim_estabelecimento
    UNION ALL SELECT 'dim_estabelecimento', 'cnes_codigo', cnes_codigo FROM dim_estabelecimento
    UNION ALL SELECT 'dim_procedimento', 'procedimento_id', procedimento_id::VARCHAR FROM dim_procedimento
    UNION ALL SELECT 'dim_procedimento', 'cod_procedimento', cod_procedimento FROM dim_procedimento
    UNION ALL SELECT 'dim_carater_atendimento', 'carater_id', carater_id::VARCHAR FROM dim_carater_atendimento
    UNION ALL SELECT 'dim_carater_atendimento', 'cod_carater_atendimento', cod_carater_atendimento
    FROM dim_carater_atendimento
) AS key_values (table_name, column_name, key_value)
GROUP BY ALL
HAVING count(*) > 1
