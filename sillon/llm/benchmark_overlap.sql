-- uses: lowered_documents
WITH texts AS (
    SELECT false AS is_item, doc_id, NULL AS item_id, lowered FROM lowered_documents
    UNION ALL
    SELECT true, NULL, item_id::VARCHAR, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM benchmark
), split AS (
    SELECT * EXCLUDE (lowered), regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts
), words AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT *, least(n_words, 10) AS size, string_agg(word || ' ', '') OVER next_ten AS run
    FROM words
    WINDOW next_ten AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + item.size)) AS place
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND starts_with(doc.run, item.run)
    WHERE NOT doc.is_item AND item.is_item AND item.place + item.size - 1 <= item.n_words
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '') AS items
    FROM lowered_documents LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(items) AS items_sha256, n_hit > 0 AS contaminated
FROM split JOIN totals USING (doc_id)
