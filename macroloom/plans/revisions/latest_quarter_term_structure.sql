SELECT *
FROM revisers_term_structure
QUALIFY rank() OVER (PARTITION BY economy_id ORDER BY survey_year DESC, survey_quarter DESC) = 1
