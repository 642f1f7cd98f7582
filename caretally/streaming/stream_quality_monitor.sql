SELECT arquivo_id, count(*) AS row_count, count(*) FILTER (sound) AS sound_rows,
    sum(COLUMNS('^bad_')::INT)::BIGINT, avg((NOT sound)::INT) AS defect_share
FROM assessed_rows
GROUP BY arquivo_id
