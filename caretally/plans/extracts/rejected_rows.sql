SELECT arquivo_id, linha,
    list_where(
        ['facility', 'month', 'quantity', 'care_type', 'fact_text', 'name', 'procedure'],
        [bad_facility, bad_month, bad_quantity, bad_care_type, bad_fact_text, bad_name, bad_procedure]
    ) AS defects,
    ano_mes, estabelecimento_cnes, complexidade, cod_grupo, grupo, cod_subgrupo, cod_procedimento,
    procedimento, quantidade, cod_carater_atendimento, carater_atendimento, cod_forma_organizacao
FROM assessed_rows
WHERE NOT sound
