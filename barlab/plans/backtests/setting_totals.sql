-- The totals of the hundred settings in each of `spans`, which the including statement defines.
WITH runs AS MATERIALIZED (
  SELECT row_number() OVER () AS id, *
  FROM (SELECT *, unnest(range(1, 11)) / 2 AS stop_mult
        FROM (SELECT *, unnest(range(1, 11))::DOUBLE AS target_mult FROM spans))),
-- repeats: range_trades
SELECT *, max(total_return) FILTER (target_mult = 10 AND stop_mult = 5) OVER span AS default_return,
       row_number() OVER (span ORDER BY round(total_return, 8) DESC, target_mult, stop_mult)
         AS place
FROM (
  SELECT symbol, start_date, target_mult, stop_mult, coalesce(sum(trade_return), 0) AS total_return,
         count(*) FILTER (outcome = 1) AS win_trades, count(*) FILTER (outcome = -1) AS loss_trades,
         count(*) FILTER (outcome = 0) AS open_trades
  FROM runs JOIN range_trades USING (id)
  GROUP BY ALL)
WINDOW span AS (PARTITION BY symbol, start_date)
