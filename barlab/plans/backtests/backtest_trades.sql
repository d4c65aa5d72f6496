-- uses: first_touch_exit clean_bars
SELECT symbol, entry_date, entry_price, target, stop_loss, exit_date,
       CASE WHEN high >= target - 1e-9 THEN 1 WHEN low <= stop_loss + 1e-9 THEN -1 ELSE 0 END
         AS outcome,
       CASE outcome WHEN 1 THEN target WHEN -1 THEN stop_loss ELSE close END AS exit_price,
       (exit_price - entry_price) / nullif(entry_price, 0) AS trade_return,
       (SELECT count(*) FROM clean_bars b
        WHERE b.symbol = x.symbol AND date > entry_date AND date <= exit_date) AS bars_held
FROM first_touch_exit x
