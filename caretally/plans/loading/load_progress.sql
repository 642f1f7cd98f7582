WITH blocks AS (
    SELECT arquivo_id, ((place - 1) // 50000 + 1)::INT AS block_no, min(linha) AS first_linha,
        max(linha) AS last_linha, count(*) AS rows_read, count(*) FILTER (kept) AS rows_kept
    FROM (SELECT *, row_number() OVER (PARTITION BY arquivo_id ORDER BY linha) AS place FROM assessed_rows)
    GROUP BY ALL
)
SELECT *, (sum(rows_kept) OVER (PARTITION BY arquivo_id ORDER BY block_no))::BIGINT AS running_kept
FROM blocks
