WITH signs AS (
    SELECT vec_id, [x > 0 FOR x IN embedding] AS bits
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF x IS NULL OR isnan(x)]) = 0
),
pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id AS neighbor_id,
           len([pair FOR pair IN list_zip(query.bits, other.bits) IF pair[1] <> pair[2]]) AS distance
    FROM signs AS query
    JOIN signs AS other ON len(query.bits) = len(other.bits)
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank, neighbor_id, distance
FROM pairs
QUALIFY rank <= 10
