-- One row for each strict-load rule that an extract row breaks.
SELECT arquivo_id, linha, unnest(list_filter([
    CASE WHEN ano_mes IS NOT NULL AND bad_month THEN 'month_format' END,
    CASE WHEN NOT is_integer THEN 'quantity_format' END,
    CASE WHEN kept AND ano_mes IS NULL THEN 'month_null' END,
    CASE WHEN kept AND is_integer AND bad_quantity THEN 'quantity_range' END,
    CASE WHEN kept AND bad_care_type THEN 'care_type' END,
    CASE WHEN kept AND bad_fact_text THEN 'fact_text' END,
    CASE WHEN kept AND bad_name AND facility_row = 1 THEN 'name' END,
    CASE WHEN kept AND bad_procedure AND (procedure_row = 1 OR cod_procedimento IS NULL)
        THEN 'procedure' END
], lambda broken: broken IS NOT NULL)) AS rule_name
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY kept, cnes_codigo ORDER BY arquivo_id, linha) AS facility_row,
        row_number() OVER (PARTITION BY kept, cod_procedimento ORDER BY arquivo_id, linha) AS procedure_row
    FROM assessed_rows
)
