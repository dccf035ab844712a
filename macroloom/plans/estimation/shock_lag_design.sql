WITH months AS (
    SELECT *, 12 * month[1:4]::INTEGER + month[6:7]::INTEGER AS month_no FROM estimation_sample
), histories AS (
    SELECT *,
        coalesce(list(struct_pack(month_no, shock, shock_or_zero)) OVER (
            PARTITION BY economy_id ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS earlier
    FROM months
), shocked AS (
    SELECT *, list_reverse([past FOR past IN earlier IF past.shock IS NOT NULL]) AS events FROM histories
)
SELECT economy_id, month, shock,
    [events[k].shock FOR k IN range(1, 9)] AS event_lags,
    [[past.shock_or_zero FOR past IN earlier IF past.month_no = month_no - k][1] FOR k IN range(1, 9)] AS calendar_lags,
    month_no - events[8].month_no AS months_back
FROM shocked
