-- uses: indicator_inputs
SELECT symbol, date, avg_volume, volume_above FROM indicator_inputs
