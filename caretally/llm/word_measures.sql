-- The measures of each document that need no language profile.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, words[place:place + 2] AS phrase
    FROM split, unnest(range(1, len(words) - 1)) AS places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, text, words, coalesce(n_repeat_words, 0) AS n_repeat_words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured
