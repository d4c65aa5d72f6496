-- uses: symbol_catalog
SELECT symbol, min_date, max_date FROM symbol_catalog
