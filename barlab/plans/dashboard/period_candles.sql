-- uses: clean_bars
SELECT symbol, timeframe,
       if(timeframe = 'weekly', day + ((8 - isodow(day)) % 7)::INTEGER, last_day(day)) AS date,
       arg_min(open, day) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, day) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT * RENAME (date AS day), unnest(['weekly', 'monthly']) AS timeframe FROM clean_bars)
GROUP BY ALL
