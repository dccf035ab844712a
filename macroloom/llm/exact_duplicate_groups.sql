SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(folded) AS text_sha256
FROM folded_documents
WINDOW same_text AS (PARTITION BY folded)
