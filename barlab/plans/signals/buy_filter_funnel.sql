-- uses: analyze_bars indicator_inputs
SELECT year(date)::INTEGER AS year, count(*) AS bars, count(*) FILTER (trending) AS uptrend,
       count(*) FILTER (trending AND ahead) AS above_average,
       count(*) FILTER (trending AND ahead AND volume_above) AS on_volume,
       count(*) FILTER (trending AND ahead AND volume_above AND close_rising) AS rising,
       count(*) FILTER (signal = 'Buy') AS buys,
       count(*) FILTER (trending AND ahead AND volume_above AND close_rising AND rsi IS NULL)
         AS no_rsi
FROM (SELECT *, sma_21 - sma_80 > 1e-9 AS trending, close - sma_21 > 1e-9 AS ahead
      FROM analyze_bars)
JOIN indicator_inputs USING (symbol, date)
GROUP BY ALL
