-- uses: daily_history resampled_history
SELECT request_id, symbol, timeframe, date, unnest(['close', 'sma_21', 'sma_80']) AS indicator,
       unnest([close, sma_21, sma_80]) AS price
FROM (SELECT *, 'daily' AS timeframe FROM daily_history
      UNION ALL BY NAME SELECT * FROM resampled_history)
