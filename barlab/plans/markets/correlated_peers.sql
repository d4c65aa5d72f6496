-- uses: peer_correlations
SELECT symbol, year,
       (row_number() OVER (PARTITION BY symbol, year
                           ORDER BY round(correlation, 9) DESC, peer))::INTEGER AS position,
       peer, n, correlation
FROM peer_correlations
QUALIFY position <= 3
