WITH chosen AS (
    SELECT *
    FROM yield_curve_ingest
    QUALIFY (feed = 'curve_web') = bool_or(feed = 'curve_web') OVER (PARTITION BY economy_id)
), daily AS (
    SELECT economy_id, date_trunc('month', obs_date) AS month_start, rate_2y
    FROM chosen
    QUALIFY row_number() OVER (PARTITION BY economy_id, obs_date ORDER BY file_id DESC, record_no DESC) = 1
), calendar AS (
    SELECT economy_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM daily
    GROUP BY economy_id
)
SELECT economy_id, strftime(month_start, '%Y-%m') AS month, count(rate_2y) AS days, avg(rate_2y) AS mean_2y
FROM calendar
LEFT JOIN daily USING (economy_id, month_start)
GROUP BY economy_id, month_start
