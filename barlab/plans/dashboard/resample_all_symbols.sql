-- uses: analyze_bars filled_returns
WITH ranges AS (
  SELECT DISTINCT 0 AS request_id, symbol, NULL::DATE AS start_date, NULL::DATE AS end_date,
         unnest(['weekly', 'monthly']) AS timeframe
  FROM analyze_bars),
-- repeats: resampled_ranges
SELECT * EXCLUDE (request_id) FROM resampled_ranges
