-- uses: analyze_bars
SELECT symbol, date AS entry_date, close AS entry_price,
       close + 10 * atr AS target, close - 5 * atr AS stop_loss
FROM analyze_bars
QUALIFY signal = 'Buy' AND date < max(date) OVER (PARTITION BY symbol)
