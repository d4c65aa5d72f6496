-- uses: analyze_bars
SELECT symbol, date, CASE WHEN signal = 'Buy' THEN close END AS buy_price,
       CASE WHEN signal = 'Sell' THEN close END AS sell_price
FROM analyze_bars
