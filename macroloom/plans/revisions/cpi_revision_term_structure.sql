SELECT * EXCLUDE (variable) FROM revisers_term_structure WHERE variable = 'cpi'
