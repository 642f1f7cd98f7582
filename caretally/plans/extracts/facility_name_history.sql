WITH monthly AS (
    SELECT cnes_codigo, competencia, nome
    FROM sound_rows GROUP BY cnes_codigo, competencia, nome
    QUALIFY row_number() OVER (PARTITION BY cnes_codigo, competencia ORDER BY count(*) DESC, nome) = 1
),
runs AS (
    SELECT cnes_codigo, nome, min(competencia) AS valid_from, count(*)::INT AS months_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY cnes_codigo ORDER BY competencia)
            - row_number() OVER (PARTITION BY cnes_codigo, nome ORDER BY competencia) AS run
        FROM monthly
    )
    GROUP BY cnes_codigo, nome, run
)
SELECT cnes_codigo, (row_number() OVER in_time)::INT AS version_no, nome, valid_from,
    lead(valid_from) OVER in_time AS valid_to, months_seen
FROM runs
WINDOW in_time AS (PARTITION BY cnes_codigo ORDER BY valid_from)
