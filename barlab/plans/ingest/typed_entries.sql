-- uses: response_entries
SELECT fetch_id, symbol, date_text, fetched_at,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS date,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
       CASE WHEN regexp_full_match(volume_text, ' *[+-]?\d+ *')
            THEN TRY_CAST(volume_text AS BIGINT) END AS volume
FROM (
  SELECT *, [
    CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END
    FOR price IN [open_text, high_text, low_text, close_text]] AS prices
  FROM response_entries)
QUALIFY row_number() OVER (PARTITION BY fetch_id, date_text ORDER BY entry_number DESC) = 1
