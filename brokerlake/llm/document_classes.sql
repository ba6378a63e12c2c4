WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))])
               AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one
    JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT links.doc_id, reached_id FROM links JOIN reached ON reached.doc_id = other_id AND reached_id < links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links, min(reached_id) AS class_id
FROM reached
GROUP BY doc_id
