-- The lines of each CSV file after its header, as twelve fields or as a broken line.
WITH lines AS (
    SELECT arquivo_id, linha, '("(?:[^"]|"")*"|[^",]*),' AS field,
        array_to_string(list_transform(regexp_extract_all(hex(conteudo), '..'),
            lambda byte: chr(('0x' || byte)::INT)), '') AS line
    FROM linha_csv
    WHERE octet_length(conteudo) > 0
    QUALIFY row_number() OVER (PARTITION BY arquivo_id ORDER BY linha) > 1
),
split AS (
    SELECT *, regexp_full_match(line || ',', '(?:' || field || '){12}') AS is_record,
        list_transform(regexp_extract_all(line || ',', field, 1),
            lambda text: if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)) AS contents,
        list_transform(contents,
            lambda text: CASE WHEN is_record AND text NOT IN ('', 'NA', 'N/A', 'NULL', 'nan') THEN text END) AS v
    FROM lines
)
SELECT arquivo_id, linha, v[1] AS ano_mes, v[2] AS estabelecimento_cnes, v[3] AS complexidade, v[4] AS cod_grupo,
    v[5] AS grupo, v[6] AS cod_subgrupo, v[7] AS cod_procedimento, v[8] AS procedimento, v[9] AS quantidade,
    v[10] AS cod_carater_atendimento, v[11] AS carater_atendimento, v[12] AS cod_forma_organizacao,
    CASE WHEN NOT is_record THEN line END AS broken_line
FROM split
