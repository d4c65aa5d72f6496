-- uses: decoded_responses
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS attempts,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (status = 'ok') AS delivered,
       count(*) FILTER (status = 'failed') AS failed, attempts - delivered - failed AS unusable,
       100 * (failed + unusable) / attempts AS failure_pct
FROM (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
  FROM (SELECT DISTINCT fetch_id, fetched_at, attempt, status FROM decoded_responses))
GROUP BY window_start
