-- uses: indicator_inputs
SELECT symbol, date, true_range FROM indicator_inputs
