WITH pushes AS (
    SELECT push_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM review_inbox
), winners AS (
    SELECT push_id, body, body ->> 'run_id' AS run_id, json_extract(body, '$.suggestions[*]') AS elements
    FROM pushes
    WHERE json_type(body, '$.run_id') = 'VARCHAR' AND run_id != '' AND len(elements) > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY push_id DESC) = 1
), listed AS (
    SELECT run_id, generate_subscripts(elements, 1)::INTEGER AS ordinal, push_id,
        body ->> 'source_path' AS source_path, body ->> 'generated_at' AS generated_at, unnest(elements) AS element
    FROM winners
)
SELECT * EXCLUDE (element), element ->> 'id' AS suggestion_id, element ->> 'category' AS category,
    element ->> 'status' AS status, element ->> 'original_text' AS original_text,
    element ->> 'replacement_text' AS replacement_text, element ->> 'rationale' AS rationale,
    element ->> 'context_before' AS context_before, element ->> 'context_after' AS context_after
FROM listed
