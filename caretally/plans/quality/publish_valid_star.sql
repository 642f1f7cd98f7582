WITH breaches AS (
    SELECT 'dim_estabelecimento' AS table_name, estabelecimento_id AS id, cnes_codigo AS code,
        CASE WHEN cnes_codigo || nome IS NULL THEN 'null_value'
            WHEN length(cnes_codigo) > 7 OR length(nome) > 200 THEN 'too_long' END AS breach
    FROM dim_estabelecimento
    UNION ALL
    SELECT 'dim_procedimento', procedimento_id, cod_procedimento,
        CASE WHEN cod_procedimento || procedimento || cod_grupo || grupo || cod_subgrupo IS NULL THEN 'null_value'
            WHEN length(cod_procedimento) > 10 OR length(procedimento) > 250 OR length(cod_grupo) > 2
                OR length(grupo) > 150 OR length(cod_subgrupo) > 4 THEN 'too_long' END
    FROM dim_procedimento
    UNION ALL
    SELECT 'dim_carater_atendimento', carater_id, cod_carater_atendimento,
        CASE WHEN cod_carater_atendimento || carater_atendimento || categoria IS NULL THEN 'null_value'
            WHEN length(cod_carater_atendimento) > 2 OR length(carater_atendimento) > 100
                OR length(categoria) > 20 THEN 'too_long'
            WHEN categoria NOT IN ('Ambulatorial', 'Emergencia') THEN 'bad_value' END
    FROM dim_carater_atendimento
),
members AS (
    SELECT table_name, id, coalesce(breach,
        if(id = min(id) OVER (PARTITION BY table_name, code, breach), 'published', 'duplicate')) AS outcome
    FROM breaches
),
published AS (SELECT table_name, id FROM members WHERE outcome = 'published'),
facts AS (
    SELECT quantidade, CASE
        WHEN estabelecimento_id IS NULL OR procedimento_id IS NULL OR carater_id IS NULL
            OR complexidade IS NULL OR cod_forma_organizacao IS NULL THEN 'null_value'
        WHEN length(complexidade) > 30 OR length(cod_forma_organizacao) > 10 THEN 'too_long'
        WHEN quantidade < 0 THEN 'bad_value'
        WHEN estabelecimento_id NOT IN (SELECT id FROM published WHERE table_name = 'dim_estabelecimento')
            OR procedimento_id NOT IN (SELECT id FROM published WHERE table_name = 'dim_procedimento')
            OR carater_id NOT IN (SELECT id FROM published WHERE table_name = 'dim_carater_atendimento')
            THEN 'orphan'
        WHEN row_number() OVER (PARTITION BY atendimento_id) > 1 THEN 'duplicate'
        ELSE 'published' END AS outcome
    FROM fato_atendimento
)
SELECT table_name, outcome, count(*) AS row_count, NULL::BIGINT AS total FROM members GROUP BY ALL
UNION ALL
SELECT 'fato_atendimento', outcome, count(*), sum(quantidade)::BIGINT FROM facts GROUP BY ALL
