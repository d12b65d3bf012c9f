SELECT unnest(['csv', 'tsv', 'json', 'parquet']) AS format, * FROM app_reports_raw
