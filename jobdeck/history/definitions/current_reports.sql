-- uses: parsed_fetches
SELECT * FROM parsed_fetches WHERE NOT is_malformed QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY app_id)
