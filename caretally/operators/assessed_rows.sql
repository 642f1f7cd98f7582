-- Every extract row with its cleaned values (prefixed clean_) and a flag for each defect.
WITH cleaned AS (
    SELECT *,
        '[\pZ\t-\r\x1c-\x1f\x85]' AS space,
        '^' || space || '+|' || space || '+$' AS padding,
        '^([0-9]{7})' || space || '+([^\n]*)\n?$' AS facility,
        coalesce(regexp_full_match(estabelecimento_cnes, facility), false) AS kept,
        regexp_extract(estabelecimento_cnes, facility, 1) AS cnes_codigo,
        regexp_extract(estabelecimento_cnes, facility, 2) AS nome,
        CASE WHEN regexp_full_match(ano_mes, '[0-9]{4}(0[1-9]|1[0-2])') AND ano_mes NOT LIKE '0000%'
            THEN try_cast(ano_mes[1:4] || '-' || ano_mes[5:6] || '-01' AS DATE) END AS competencia,
        regexp_replace(complexidade, padding, '', 'g') AS clean_complexidade,
        regexp_replace(grupo, padding, '', 'g') AS clean_grupo,
        regexp_replace(procedimento, padding, '', 'g') AS clean_procedimento,
        regexp_replace(cod_carater_atendimento, padding, '', 'g') AS clean_care_code,
        regexp_replace(cod_forma_organizacao, padding, '', 'g') AS clean_form,
        regexp_replace(quantidade, padding, '', 'g') AS digits,
        coalesce(regexp_full_match(digits, '[+-]?[0-9]+'), false) AS is_integer,
        CASE WHEN is_integer THEN try_cast(digits AS INTEGER) END AS clean_quantidade
    FROM extrato_atendimento
)
SELECT *,
    NOT kept AS bad_facility,
    competencia IS NULL AS bad_month,
    coalesce(clean_quantidade < 0, true) AS bad_quantity,
    coalesce(clean_care_code NOT IN ('01', '02', '03', '04', '05', '06', '99'), true) AS bad_care_type,
    coalesce(length(clean_complexidade) > 30 OR length(clean_form) > 10, true) AS bad_fact_text,
    kept AND length(nome) > 200 AS bad_name,
    coalesce(length(cod_procedimento) > 10 OR length(clean_procedimento) > 250 OR length(cod_grupo) > 2
        OR length(clean_grupo) > 150 OR length(cod_subgrupo) > 4, true) AS bad_procedure,
    NOT (bad_facility OR bad_month OR bad_quantity OR bad_care_type OR bad_fact_text OR bad_name
        OR bad_procedure) AS sound
FROM cleaned
