-- uses: analyze_bars
SELECT b.symbol, min(b.date) AS entry_date, arg_min(b.close, b.date) AS entry_price,
       s.date AS exit_date, s.close AS exit_price, count(*) AS buy_signals,
       exit_price / nullif(entry_price, 0) - 1 AS trade_return
FROM (SELECT * FROM analyze_bars WHERE signal = 'Buy') b
ASOF LEFT JOIN (SELECT * FROM analyze_bars WHERE signal = 'Sell') s
  ON s.symbol = b.symbol AND b.date < s.date
GROUP BY b.symbol, s.date, s.close
