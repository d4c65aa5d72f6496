-- uses: level_touches clean_bars
WITH played AS (
  SELECT t.tenths AS target_tenths, -s.tenths AS stop_tenths,
         CASE WHEN s.touched < t.touched THEN -1 WHEN isfinite(t.touched) THEN 1 ELSE 0 END
           AS outcome,
         CASE outcome WHEN 1 THEN t.level_return WHEN -1 THEN s.level_return
              ELSE (last_close - t.entry_price) / nullif(t.entry_price, 0) END AS trade_return
  FROM level_touches t
  JOIN level_touches s USING (symbol, entry_date)
  JOIN (SELECT symbol, arg_max_null(close, date) AS last_close FROM clean_bars GROUP BY symbol)
    USING (symbol)
  WHERE t.tenths > 0 AND s.tenths < 0
  UNION ALL
  SELECT range::INTEGER, unnest(range(5, 51))::INTEGER, NULL, NULL FROM range(10, 101))
SELECT target_tenths, stop_tenths, count(*) FILTER (outcome = 1) AS win_trades,
       count(*) FILTER (outcome = -1) AS loss_trades, count(*) FILTER (outcome = 0) AS open_trades,
       coalesce(100 * win_trades / nullif(win_trades + loss_trades, 0), 0) AS win_rate,
       coalesce(sum(trade_return), 0) AS total_return
FROM played
GROUP BY target_tenths, stop_tenths
