-- uses: clean_bars ingest_quotes
SELECT * FROM clean_bars UNION ALL SELECT * FROM ingest_quotes
