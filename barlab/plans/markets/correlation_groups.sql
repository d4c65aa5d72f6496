-- uses: peer_correlations clean_bars
WITH RECURSIVE linked AS (
  SELECT * FROM peer_correlations WHERE round(correlation, 9) >= 0.7
), reach AS (
  SELECT DISTINCT symbol, year(date)::INTEGER AS year, symbol AS member FROM clean_bars
  UNION
  SELECT r.symbol, r.year, peer FROM reach r JOIN linked l ON l.symbol = member AND l.year = r.year)
SELECT symbol, year, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol AND l.year = r.year) AS links
FROM reach r
GROUP BY symbol, year
