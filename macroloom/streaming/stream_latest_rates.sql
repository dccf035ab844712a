WITH feeds AS (
    SELECT economy_id, feed, count(*) AS files,
        count(*) FILTER (file_id NOT IN (SELECT file_id FROM rate_csv_ingest)) AS failed_files
    FROM landed_files
    WHERE feed IN ('ffr_csv', 'bill_csv', 'bill_mirror')
    GROUP BY economy_id, feed
), latest AS (
    SELECT economy_id, feed, obs_date AS latest_date, rate, file_id
    FROM rate_csv_ingest
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY economy_id, feed ORDER BY obs_date DESC, file_id DESC, record_no DESC) = 1
)
SELECT * FROM feeds LEFT JOIN latest USING (economy_id, feed)
