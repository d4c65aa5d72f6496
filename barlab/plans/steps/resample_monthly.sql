-- uses: resample_all_symbols
SELECT * EXCLUDE (timeframe) FROM resample_all_symbols WHERE timeframe = 'monthly'
