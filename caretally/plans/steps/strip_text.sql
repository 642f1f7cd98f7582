SELECT arquivo_id, linha, clean_complexidade AS complexidade, clean_grupo AS grupo,
    clean_procedimento AS procedimento, clean_care_code AS cod_carater_atendimento,
    clean_form AS cod_forma_organizacao
FROM assessed_rows
