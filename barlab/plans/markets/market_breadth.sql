-- uses: analyze_bars
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS ad_line
FROM (
  SELECT date, count(*) AS symbols, count(*) FILTER (signal = 'Buy') AS buys,
         count(*) FILTER (signal = 'Sell') AS sells, count(*) FILTER (signal = 'Hold') AS holds,
         count(*) FILTER (daily_return > 0) AS advancers,
         count(*) FILTER (daily_return < 0) AS decliners, median(daily_return) AS median_return
  FROM analyze_bars GROUP BY date)
