-- uses: latest_responses
SELECT symbol, payload FROM latest_responses WHERE payload <> ''
