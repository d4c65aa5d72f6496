-- uses: clean_bars
SELECT symbol, date, greatest(high - low, abs(high - prev), abs(low - prev)) AS true_range,
       close - prev AS price_change,
       CASE WHEN close > prev THEN close - prev ELSE 0 END AS gain,
       CASE WHEN close < prev THEN prev - close ELSE 0 END AS loss,
       avg_volume, volume - avg_volume > 1e-9 AS volume_above, close - prev > 1e-9 AS close_rising
FROM (
  SELECT *, lag(close) OVER w AS prev, avg(volume::DOUBLE) OVER (w ROWS 9 PRECEDING) AS avg_volume
  FROM clean_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date))
