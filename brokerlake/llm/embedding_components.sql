WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0 AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one
    JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.95 END
),
reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reached ON reached.vec_id = other_id AND reached_id < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
