-- uses: upsert_bars
WITH clean_bars AS (SELECT * FROM upsert_bars),
-- repeats: indicator_inputs analyze_bars
SELECT a.*, renewed_from
FROM analyze_bars a
JOIN (SELECT symbol, min(date) AS renewed_from FROM upsert_bars
      WHERE action IN ('inserted', 'updated') GROUP BY symbol) USING (symbol)
WHERE date >= renewed_from
