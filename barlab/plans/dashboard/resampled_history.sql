-- uses: analyze_bars filled_returns
WITH ranges AS (SELECT DISTINCT * FROM history_requests WHERE timeframe IN ('weekly', 'monthly')),
-- repeats: resampled_ranges
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY date DESC) AS position,
       * EXCLUDE (request_id)
FROM resampled_ranges
