-- uses: resample_all_symbols period_candles
SELECT *
FROM (SELECT symbol, timeframe, date FROM resample_all_symbols)
LEFT JOIN period_candles USING (symbol, timeframe, date)
