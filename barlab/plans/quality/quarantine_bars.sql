-- uses: typed_rows
SELECT * FROM (
  SELECT fetch_id, date_text, unnest([
    CASE WHEN date IS NULL THEN 'bad_date' END,
    CASE WHEN date IS NOT NULL AND date NOT IN (SELECT session_date FROM trading_days)
         THEN 'not_a_session' END,
    CASE WHEN symbol NOT IN (SELECT symbol FROM tickers) THEN 'unknown_symbol' END,
    CASE WHEN open + high + low + close IS NULL THEN 'missing_price' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
    CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END,
    CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close
         THEN 'bad_range' END]) AS reason, symbol
  FROM (SELECT DISTINCT * FROM typed_rows))
WHERE reason IS NOT NULL
