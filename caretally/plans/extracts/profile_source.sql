WITH verdicts AS (
    SELECT arquivo_id,
        COLUMNS(['ano_mes', 'estabelecimento_cnes', 'complexidade', 'cod_grupo', 'grupo', 'cod_subgrupo',
            'cod_procedimento', 'procedimento', 'quantidade', 'cod_carater_atendimento',
            'cod_forma_organizacao']) IS NULL,
        estabelecimento_cnes IS NOT NULL AND NOT kept AS facility_format
    FROM assessed_rows
)
SELECT arquivo_id, check_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed,
    NOT bool_or(failed) AS passed
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (arquivo_id)) INTO NAME check_name VALUE failed)
GROUP BY ALL
