-- The cleaned extract rows with a well-formed facility field.
SELECT arquivo_id, linha, competencia, cnes_codigo, nome, clean_complexidade AS complexidade,
    cod_grupo, clean_grupo AS grupo, cod_subgrupo, cod_procedimento,
    clean_procedimento AS procedimento, clean_quantidade AS quantidade,
    clean_care_code AS cod_carater_atendimento, carater_atendimento,
    clean_form AS cod_forma_organizacao, sound
FROM assessed_rows
WHERE kept
