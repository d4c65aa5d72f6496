-- uses: clean_bars
WITH splits AS (
  SELECT * FROM stock_splits
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date
                             ORDER BY announced_at DESC, notice_id DESC) = 1)
SELECT symbol, date, factor, open / factor AS open, high / factor AS high, low / factor AS low,
       close / factor AS close, volume * factor AS volume
FROM (
  SELECT *, (SELECT coalesce(product(new_shares / old_shares), 1) FROM splits s
             WHERE s.symbol = b.symbol AND ex_date > date AND new_shares > 0 AND old_shares > 0
            ) AS factor
  FROM clean_bars b)
