-- uses: parsed_fetches
SELECT * EXCLUDE (fetched_at) FROM parsed_fetches
