WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[\t-\r\p{Z}\x{FEFF}]+|\\[A-Za-z@]+|[\w''-]+|(?s:.)') AS tokens
    FROM documents
), listed AS (
    SELECT doc_id, generate_subscripts(tokens, 1)::INTEGER AS token_no, unnest(tokens) AS token FROM split
)
SELECT *,
    CASE
        WHEN regexp_full_match(token, '[\t-\r\p{Z}\x{FEFF}]+') THEN 'space'
        WHEN regexp_full_match(token, '\\[A-Za-z@]+') THEN 'command'
        WHEN regexp_full_match(token, '[\w''-]+') THEN 'word'
        ELSE 'other'
    END AS kind
FROM listed
