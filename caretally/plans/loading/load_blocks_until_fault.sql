WITH blocks AS (
    SELECT arquivo_id, ((place - 1) // 50000 + 1)::INT AS block_no, count(*) AS rows_read,
        count(*) FILTER (kept) AS rows_kept, count(fatal) AS faults
    FROM (SELECT *, row_number() OVER (PARTITION BY arquivo_id ORDER BY linha) AS place FROM assessed_rows)
    LEFT JOIN (SELECT DISTINCT arquivo_id, linha, true AS fatal FROM offences) USING (arquivo_id, linha)
    GROUP BY ALL
)
SELECT arquivo_id, block_no, rows_read,
    CASE so_far WHEN 0 THEN 'committed' WHEN faults THEN 'failed' ELSE 'not_run' END AS status,
    if(so_far = 0, rows_kept, 0) AS facts_stored
FROM (SELECT *, sum(faults) OVER (ORDER BY arquivo_id, block_no) AS so_far FROM blocks)
