WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM main.documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, count(DISTINCT doc.place + step) AS n_hit,
           list_sort(list(DISTINCT item.id::VARCHAR) FILTER (item.id IS NOT NULL)) AS item_ids
    FROM windows AS doc
    JOIN windows AS item ON doc.phrase = item.phrase
    JOIN range(10) AS steps(step) ON step < doc.size
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
