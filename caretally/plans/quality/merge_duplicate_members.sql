SELECT * FROM (
    SELECT atendimento_id, coalesce(e.survivor, f.estabelecimento_id) AS estabelecimento_id,
        coalesce(p.survivor, f.procedimento_id) AS procedimento_id,
        coalesce(c.survivor, f.carater_id) AS carater_id,
        if(e.survivor <> e.id, 1, 0) + if(p.survivor <> p.id, 1, 0) + if(c.survivor <> c.id, 1, 0) AS changed_ids
    FROM fato_atendimento f
    LEFT JOIN (SELECT estabelecimento_id AS id, min(id) OVER (PARTITION BY cnes_codigo) AS survivor
        FROM dim_estabelecimento) e ON e.id = f.estabelecimento_id
    LEFT JOIN (SELECT procedimento_id AS id, min(id) OVER (PARTITION BY cod_procedimento) AS survivor
        FROM dim_procedimento) p ON p.id = f.procedimento_id
    LEFT JOIN (SELECT carater_id AS id, min(id) OVER (PARTITION BY cod_carater_atendimento) AS survivor
        FROM dim_carater_atendimento) c ON c.id = f.carater_id
)
WHERE changed_ids > 0
