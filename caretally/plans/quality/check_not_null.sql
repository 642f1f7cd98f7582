WITH filled AS (
    SELECT 'fato_atendimento' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM fato_atendimento
    UNION ALL BY NAME
    SELECT 'dim_estabelecimento' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM dim_estabelecimento
    UNION ALL BY NAME
    SELECT 'dim_procedimento' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM dim_procedimento
    UNION ALL BY NAME
    SELECT 'dim_carater_atendimento' AS table_name, count(*) AS rows_checked, count(COLUMNS(*))
    FROM dim_carater_atendimento
)
SELECT table_name, column_name, rows_checked, rows_checked - filled_rows AS null_rows, null_rows = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME column_name VALUE filled_rows)
