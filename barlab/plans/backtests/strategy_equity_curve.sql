-- uses: backtest_trades filled_returns
WITH days AS (
  SELECT d.date, count(t.symbol) AS held_trades,
         coalesce(avg(pct_return) FILTER (pct_return > -1), 0) AS day_return
  FROM (SELECT DISTINCT date FROM filled_returns) d
  LEFT JOIN backtest_trades t ON d.date > entry_date AND d.date <= exit_date
  LEFT JOIN filled_returns r ON r.symbol = t.symbol AND r.date = d.date
  GROUP BY d.date)
SELECT *, equity / greatest(1, max(equity) OVER (ORDER BY date)) - 1 AS drawdown
FROM (SELECT *, product(1 + day_return) OVER (ORDER BY date) AS equity FROM days)
