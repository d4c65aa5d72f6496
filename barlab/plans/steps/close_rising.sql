-- uses: indicator_inputs
SELECT symbol, date, close_rising FROM indicator_inputs
