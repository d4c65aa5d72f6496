-- uses: decoded_responses
SELECT fetch_id, symbol FROM decoded_responses WHERE status = 'ok'
