WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM main.documents
), windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, [word, lead(word) OVER own, lead(word, 2) OVER own] AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE phrase[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, body, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (body),
       NOT base_failed
       AND 10 * n_symbols <= n_words
       AND word_chars BETWEEN 2 * n_words AND 15 * n_words
       AND 2 * n_dup_lines <= len(string_split(body, chr(10)))
       AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
       AND 4 * len(regexp_extract_all(body, '!')) <= n_words
       AND 100 * len(regexp_extract_all(body, chr(65533))) <= length(body) AS kept
FROM measured
