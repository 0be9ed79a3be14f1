WITH texts AS (
    SELECT doc_id, item_id, is_item, row_number() OVER () AS text_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
    )
), runs AS (
    SELECT doc_id, item_id, is_item, place,
           list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), item_runs AS (
    SELECT DISTINCT item_id, run FROM runs WHERE is_item AND (len(run) = 10 OR place = 1)
), document_runs AS (
    SELECT doc_id, place, run[1:size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM item_runs)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
        FROM document_runs JOIN item_runs USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
