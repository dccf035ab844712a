-- Each suggestion with the status and text that it has before any click.
SELECT own.* EXCLUDE (status, replacement_text),
    coalesce(nullif(source.status, ''), 'pending') AS own_status, coalesce(source.replacement_text, '') AS own_text
FROM review_inbox_load AS own
JOIN review_inbox_load AS source
    ON source.run_id = own.run_id AND (source.suggestion_id = own.suggestion_id OR source.ordinal = own.ordinal)
QUALIFY row_number() OVER (PARTITION BY own.run_id, own.ordinal ORDER BY source.ordinal DESC) = 1
