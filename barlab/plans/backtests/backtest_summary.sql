-- uses: backtest_ledger
WITH results AS (SELECT symbol AS id, outcome, trade_return FROM backtest_ledger),
-- repeats: result_metrics
SELECT * RENAME (id AS symbol) FROM result_metrics
