-- Takes ids to be unique and vectors to be of one length.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
      AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), degrees AS (
    SELECT vec_id, count(partner) AS n_links FROM embeddings LEFT JOIN links USING (vec_id) GROUP BY vec_id
), reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
