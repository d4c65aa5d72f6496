-- uses: analyze_bars
SELECT signal, count(*) AS n FROM analyze_bars GROUP BY signal
