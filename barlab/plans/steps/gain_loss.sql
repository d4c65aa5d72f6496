-- uses: indicator_inputs
SELECT symbol, date, price_change, gain, loss FROM indicator_inputs
