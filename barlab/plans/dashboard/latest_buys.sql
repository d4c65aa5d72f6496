-- uses: recent_buys
SELECT (row_number() OVER (ORDER BY date DESC, symbol))::INTEGER AS position, date, symbol, close
FROM recent_buys
QUALIFY position <= 10
