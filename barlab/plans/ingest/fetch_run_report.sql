-- uses: decoded_responses
SELECT fetched_at::DATE AS run_date, count(*) AS attempts,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (attempt > 1 AND status = 'ok') AS recovered,
       count(DISTINCT symbol) AS symbols_asked,
       count(DISTINCT symbol) FILTER (status = 'ok') AS symbols_delivered,
       symbols_asked - count(DISTINCT symbol) FILTER (status <> 'failed') AS symbols_failed,
       symbols_asked - symbols_delivered - symbols_failed AS symbols_empty
FROM (SELECT DISTINCT fetch_id, symbol, fetched_at, attempt, status FROM decoded_responses)
GROUP BY run_date
