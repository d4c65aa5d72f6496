-- uses: analyze_bars
WITH spans AS (
  SELECT DISTINCT symbol, make_date(year(date), 1, 1) AS start_date,
         make_date(year(date), 12, 31) AS end_date
  FROM analyze_bars),
-- repeats: setting_totals
SELECT symbol, year(test.start_date)::INTEGER AS test_year, target_mult, stop_mult,
       train.total_return AS train_return,
       test.win_trades + test.loss_trades + test.open_trades AS test_trades,
       test.total_return AS test_return, test.default_return
FROM setting_totals train JOIN setting_totals test USING (symbol, target_mult, stop_mult)
WHERE train.place = 1 AND year(test.start_date) = year(train.start_date) + 1
