SELECT DISTINCT response_id, variable, horizon, economy_id, forecaster_id, survey_year, survey_quarter,
    CASE WHEN revision IS NOT NULL THEN 'number' WHEN trim(cell, ' ') IN ('', '.', 'NA') THEN 'blank' ELSE 'junk' END
        AS cell_state,
    revision
FROM revision_values
WHERE survey_year IS NOT NULL AND survey_quarter IS NOT NULL AND cell IS NOT NULL
