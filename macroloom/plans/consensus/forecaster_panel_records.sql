SELECT * EXCLUDE (cbi_cpi, cbi_rgdp, cbi_ffr),
    map_from_entries(
        [entry FOR entry IN [('cpi', cbi_cpi), ('rgdp', cbi_rgdp), ('ffr', cbi_ffr)] IF entry[2] IS NOT NULL]) AS cbi
FROM forecaster_panel_build
