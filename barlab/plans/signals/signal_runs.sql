-- uses: analyze_bars
WITH changes AS (
  SELECT *, signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY symbol ORDER BY date)
            AS signal_change
  FROM analyze_bars
), runs AS (
  SELECT *, count(*) FILTER (signal_change) OVER (PARTITION BY symbol ORDER BY date) AS run_id
  FROM changes)
SELECT symbol, date, signal, signal_change, run_id,
       arg_min(close, date) FILTER (signal = 'Buy') OVER run AS buy_price,
       arg_max(close, date) FILTER (signal = 'Sell') OVER run AS sell_price
FROM runs
WINDOW run AS (PARTITION BY symbol, run_id)
