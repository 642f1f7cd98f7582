SELECT *, total / nullif(sum(total) OVER (PARTITION BY competencia), 0) AS month_share
FROM (
    SELECT competencia, complexidade, sum(quantidade)::BIGINT AS total,
        sum(if(categoria = 'Ambulatorial', quantidade, 0))::BIGINT AS ambulatorial,
        sum(if(categoria = 'Emergencia', quantidade, 0))::BIGINT AS emergencia
    FROM fato_atendimento JOIN dim_carater_atendimento USING (carater_id)
    GROUP BY ALL
)
