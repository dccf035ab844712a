SELECT economy_id, feed, obs_date,
    first(records.rate ORDER BY records.file_id DESC, record_no DESC) AS rate,
    first(records.rate ORDER BY records.file_id, record_no DESC) AS first_rate,
    max(records.file_id) AS file_id,
    count(DISTINCT records.file_id) AS files,
    first(records.rate ORDER BY records.file_id DESC, record_no DESC) IS DISTINCT FROM first_rate AS restated
FROM rate_csv_ingest AS records
GROUP BY economy_id, feed, obs_date
