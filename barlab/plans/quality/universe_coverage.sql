-- uses: symbol_catalog
SELECT symbol,
       CASE WHEN NOT listed THEN 'unlisted' WHEN bars = 0 THEN 'no_bars'
            WHEN behind > 0 THEN 'stale' ELSE 'current' END AS status,
       bars, last_date, CASE WHEN bars > 0 THEN behind END AS sessions_behind
FROM (
  SELECT coalesce(c.symbol, t.symbol) AS symbol, t.symbol IS NOT NULL AS listed,
         coalesce(c.bars, 0) AS bars, c.max_date AS last_date,
         (SELECT count(*) FROM trading_days
          WHERE session_date > c.max_date
            AND session_date <= least(t.delisted_on, (SELECT max(max_date) FROM symbol_catalog))
         ) AS behind
  FROM symbol_catalog c FULL JOIN tickers t ON c.symbol = t.symbol)
