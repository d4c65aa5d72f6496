-- uses: universe_coverage missing_sessions clean_bars
WITH needs AS (
  SELECT symbol, status, least(first_gap, first_broken, if(status = 'stale', last_date + 1, NULL))
           AS needed_from,
         greatest(last_date, least(delisted_on, (SELECT max(date) FROM clean_bars))) AS needed_to,
         coalesce(sessions_behind, 0) AS sessions_behind,
         coalesce(missing, 0)::BIGINT AS missing_sessions, coalesce(broken, 0) AS broken_bars
  FROM universe_coverage
  JOIN tickers USING (symbol)
  LEFT JOIN (SELECT symbol, sum(sessions) AS missing, min(gap_start) AS first_gap
             FROM missing_sessions GROUP BY symbol) USING (symbol)
  LEFT JOIN (SELECT symbol, count(*) AS broken, min(date) AS first_broken
             FROM clean_bars
             WHERE (low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
                    AND volume >= 0) IS NOT TRUE
             GROUP BY symbol) USING (symbol))
SELECT symbol,
       if(status <> 'no_bars' AND 100 >= (
         SELECT count(*) FROM trading_days WHERE session_date BETWEEN needed_from AND needed_to
       ), 'compact', 'full') AS output_size,
       needed_from, sessions_behind, missing_sessions, broken_bars
FROM needs
WHERE status = 'no_bars' OR needed_from IS NOT NULL
