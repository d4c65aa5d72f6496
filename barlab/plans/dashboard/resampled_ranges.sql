-- The periods of each row of `ranges`, which the including statement defines.
WITH binned AS (
  SELECT request_id, symbol, timeframe, date AS day, a.close, sma_21, sma_80, pct_return, signal,
         if(timeframe = 'weekly', date + ((8 - isodow(date)) % 7)::INTEGER, last_day(date)) AS label
  FROM ranges JOIN analyze_bars a USING (symbol) JOIN filled_returns USING (symbol, date)
  WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
), days AS (
  SELECT request_id, symbol, timeframe,
         unnest(generate_series(min(label), max(label), INTERVAL 1 DAY))::DATE AS label
  FROM binned GROUP BY request_id, symbol, timeframe)
SELECT request_id, symbol, timeframe, label AS date, arg_max(close, day) AS close,
       arg_max(sma_21, day) AS sma_21, arg_max(sma_80, day) AS sma_80,
       coalesce(sum(pct_return), 0) AS pct_return, arg_max(signal, day) AS signal
FROM days LEFT JOIN binned USING (request_id, symbol, timeframe, label)
WHERE if(timeframe = 'weekly', isodow(label) = 1, label = last_day(label))
GROUP BY request_id, symbol, timeframe, label
