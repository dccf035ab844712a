-- The clicks on single suggestions, each once, with the status that they set.
SELECT DISTINCT *,
    CASE action_kind WHEN 'accept' THEN 'accepted' WHEN 'reject' THEN 'rejected' WHEN 'reset' THEN 'pending' END
        AS verdict
FROM review_actions
WHERE suggestion_id IS NOT NULL AND action_kind IN ('accept', 'reject', 'reset', 'save')
