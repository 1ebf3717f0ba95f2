-- uses: lowered_documents
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_three AS shingle
    FROM words
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM lowered_documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one.doc_id, partner
    FROM intersections JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
