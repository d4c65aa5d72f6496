-- uses: analyze_bars
SELECT * FROM analyze_bars
