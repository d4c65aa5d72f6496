-- The metrics per `id` of `results`, which the including statement defines.
SELECT id, count(*) FILTER (outcome <> 0) AS total_trades,
       count(*) FILTER (outcome = 1) AS win_trades, count(*) FILTER (outcome = -1) AS loss_trades,
       count(*) FILTER (outcome = 0) AS open_trades,
       if(total_trades = 0, 0, 100 * win_trades / total_trades) AS win_rate,
       avg(trade_return) FILTER (outcome = 1) AS avg_win,
       avg(trade_return) FILTER (outcome = -1) AS avg_loss,
       if(loss_trades = 0, 'infinity'::DOUBLE,
          abs(avg_win * win_trades / nullif(avg_loss * loss_trades, 0))) AS profit_factor,
       coalesce(sum(trade_return), 0) AS total_return,
       total_return / nullif(total_trades, 0) AS avg_return_per_trade
FROM results
GROUP BY id
