SELECT filter_name,
    (row_number() OVER (PARTITION BY filter_name ORDER BY option_value NULLS FIRST))::INT AS ordinal,
    option_value
FROM (
    SELECT 'estabelecimento' AS filter_name, estabelecimento AS option_value FROM view_rows
    UNION
    SELECT 'especialidade', especialidade FROM view_rows
)
