-- Links and groups of vectors from the cosine of every pair within a label.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, other FROM reached JOIN links ON links.vec_id = target
), counts AS (
    SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links USING (vec_id) GROUP BY vec_id
)
SELECT vec_id, n_links, min(target) AS component_id, vec_id = min(target) AS kept
FROM counts JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
