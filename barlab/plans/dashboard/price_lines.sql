-- uses: analyze_bars
SELECT symbol, date, unnest(['close', 'sma_21', 'sma_80']) AS indicator,
       unnest([close, sma_21, sma_80]) AS price
FROM analyze_bars
