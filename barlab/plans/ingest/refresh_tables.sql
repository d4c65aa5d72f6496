-- uses: ingest_quotes
WITH clean_bars AS (SELECT * FROM ingest_quotes),
-- repeats: indicator_inputs analyze_bars
SELECT * FROM analyze_bars
