SELECT DISTINCT ON (raw_text) COLUMNS('^etd_')
FROM @judged_rows
WHERE source = 'export' AND kept
