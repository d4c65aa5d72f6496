-- uses: analyze_bars
WITH runs AS (
  SELECT * FROM (
    SELECT DISTINCT request_id AS id, symbol, coalesce(start_date, DATE '-infinity') AS start_date,
           coalesce(end_date, DATE 'infinity') AS end_date,
           coalesce(target_mult, 10) AS target_mult, coalesce(stop_mult, 5) AS stop_mult
    FROM backtest_requests)
  WHERE target_mult BETWEEN 1 AND 10 AND stop_mult BETWEEN 0.5 AND 5
), results AS (
  WITH
  -- repeats: range_trades
  SELECT r.id, CASE WHEN date IS NOT NULL THEN coalesce(outcome, 0) END AS outcome, trade_return
  FROM runs r
  LEFT JOIN analyze_bars a ON a.symbol = r.symbol AND date BETWEEN start_date AND end_date
  LEFT JOIN (SELECT * FROM range_trades
             QUALIFY entry_date = max(entry_date) OVER (PARTITION BY id, exit_date)) t
    ON t.id = r.id AND exit_date = date),
-- repeats: result_metrics
SELECT id AS request_id, symbol, target_mult, stop_mult, total_trades + open_trades AS bars,
       m.* EXCLUDE (id)
FROM runs JOIN result_metrics m USING (id)
