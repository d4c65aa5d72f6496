-- uses: split_adjusted_bars
WITH splits AS (
  SELECT * FROM stock_splits
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date
                             ORDER BY announced_at DESC, notice_id DESC) = 1
), notices AS (
  SELECT * FROM cash_dividends
  QUALIFY row_number() OVER (PARTITION BY symbol, ex_date
                             ORDER BY announced_at DESC, notice_id DESC) = 1
), yields AS (
  SELECT symbol, ex_date, amount / (
    (SELECT coalesce(product(new_shares / old_shares), 1) FROM splits s
     WHERE s.symbol = n.symbol AND s.ex_date > n.ex_date AND new_shares > 0 AND old_shares > 0)
    * (SELECT arg_max(close, date) FROM split_adjusted_bars b
       WHERE b.symbol = n.symbol AND date < n.ex_date AND close > 0)) AS rate
  FROM notices n WHERE amount > 0 AND isfinite(amount))
SELECT symbol, date, factor AS split_factor, kept AS dividend_factor, open * kept AS open,
       high * kept AS high, low * kept AS low, close * kept AS close, volume
FROM (
  SELECT *, (SELECT coalesce(product(1 - rate), 1) FROM yields y
             WHERE y.symbol = b.symbol AND ex_date > date AND rate <= 1 - 1e-9) AS kept
  FROM split_adjusted_bars b)
