SELECT economy_id, month, line_id, first_line_id, daten, zlb, unrate, cpiaucsl, pcepi, indpro,
    ffr, ebp, gs1, dgdp, dunemp, dlip, dlcpi, dlpce, dlsent, dlnas, dlmpu
FROM last_macro_lines
