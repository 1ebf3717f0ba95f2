-- uses: lowered_documents
WITH bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(content)), '..') AS bytes FROM lowered_documents)
), strings AS (
    SELECT *, string_agg(byte, '') OVER next_fifty AS string
    FROM bytes
    WINDOW next_fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_id, place, byte, length(string) = 2 * 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM lowered_documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
