-- uses: clean_bars symbol_catalog
WITH missing AS (
  SELECT c.symbol, session_date,
         place - row_number() OVER (PARTITION BY c.symbol ORDER BY session_date) AS stretch
  FROM symbol_catalog c
  JOIN (SELECT session_date, row_number() OVER (ORDER BY session_date) AS place FROM trading_days)
    ON session_date BETWEEN min_date AND max_date
  ANTI JOIN clean_bars b ON b.symbol = c.symbol AND b.date = session_date)
SELECT symbol, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*) AS sessions
FROM missing
GROUP BY symbol, stretch
