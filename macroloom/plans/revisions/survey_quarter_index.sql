SELECT economy_id, survey_year, survey_quarter,
    survey_year || 'Q' || survey_quarter AS label,
    row_number() OVER (PARTITION BY economy_id ORDER BY survey_year, survey_quarter)::INTEGER AS period_no,
    row_number() OVER (PARTITION BY economy_id ORDER BY survey_year DESC, survey_quarter DESC) = 1 AS is_latest,
    count(*) AS responses,
    count(DISTINCT forecaster_id) AS forecasters
FROM survey_responses
WHERE survey_year IS NOT NULL AND survey_quarter IS NOT NULL
GROUP BY economy_id, survey_year, survey_quarter
