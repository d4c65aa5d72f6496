-- uses: analyze_bars symbol_catalog
WITH spans AS (SELECT symbol, min_date AS start_date, max_date AS end_date FROM symbol_catalog),
-- repeats: setting_totals
SELECT * EXCLUDE (start_date, place) FROM setting_totals WHERE place = 1
