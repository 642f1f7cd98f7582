WITH offerings AS (
    SELECT cod_procedimento, cnes_codigo, sum(quantidade) AS amount
    FROM fato_atendimento JOIN dim_estabelecimento USING (estabelecimento_id) JOIN dim_procedimento USING (procedimento_id)
    WHERE quantidade > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, (sum(amount) OVER (PARTITION BY cod_procedimento))::BIGINT AS total,
        sum(amount) OVER by_size AS so_far, row_number() OVER by_size AS place
    FROM offerings
    WINDOW by_size AS (PARTITION BY cod_procedimento ORDER BY amount DESC, cnes_codigo)
)
SELECT cod_procedimento, total, count(*) AS providers, arg_min(cnes_codigo, place) AS top_cnes_codigo,
    max(amount / total) AS top_share, sum((amount / total) ** 2) AS concentration,
    min(place) FILTER (2 * so_far >= total) AS providers_for_half
FROM ranked
GROUP BY ALL
