-- uses: period_candles
SELECT * EXCLUDE (timeframe) FROM period_candles WHERE timeframe = 'weekly'
