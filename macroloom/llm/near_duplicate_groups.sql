WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS w FROM folded_documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 2], ' ')
                                  FOR i IN range(1, greatest(len(w) - 2, least(len(w), 1)) + 1)]) AS shingles
    FROM words),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept,
       count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
