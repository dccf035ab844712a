WITH first_meetings AS (
    SELECT economy_id, strftime(meeting_date, '%Y-%m') AS month, arg_min(edition_date, meeting_no) AS edition_date,
        min(meeting_date) AS meeting_date
    FROM staff_vintage_revisions
    GROUP BY 1, 2
), variables AS (
    SELECT economy_id, month, series, unnest(['cpi', 'rgdp', 'un']) AS variable,
        unnest(['gPCPI', 'gRGDP', 'UNEMP']) AS sheet,
        unnest([raw_cpi, raw_rgdp, raw_un]) AS levels, unnest([cbi_cpi, cbi_rgdp, cbi_un]) AS supplied
    FROM consensus_monthly_build
)
SELECT economy_id, month, series, variable, h::INTEGER AS h, edition_date,
    CASE date_diff('quarter', date_trunc('quarter', edition_date), date_trunc('quarter', meeting_date)) + h
        WHEN -1 THEN b1 WHEN 0 THEN f0 WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 END AS staff,
    levels[h + 1] AS survey, staff - survey AS gap, supplied[h + 1] AS supplied_gap
FROM (SELECT *, unnest(range(5)) AS h FROM variables)
JOIN first_meetings USING (economy_id, month)
LEFT JOIN staff_editions USING (economy_id, sheet, edition_date)
WHERE levels[h + 1] IS NOT NULL
