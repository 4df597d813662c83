WITH classified AS (
    SELECT
        file_name,
        line_no,
        header IS NOT NULL AS is_header,
        len(regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"?[^,]*|[^,]*)')) AS n_fields,
        CASE
            WHEN line_no = 1 THEN NULL
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN is_header THEN 'header'
            WHEN n_fields < 37 THEN 'short'
            WHEN n_fields > 37 THEN 'long'
            ELSE 'good'
        END AS kind
    FROM ticket_file_lines
    LEFT JOIN (SELECT string_agg(column_name, ',') AS header FROM (DESCRIBE tickets))
        ON line_text = header
)
SELECT
    file_name,
    bool_or(line_no = 1 AND is_header) AS header_ok,
    count(kind) AS data_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'header') AS repeated_headers,
    count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines,
    count(*) FILTER (kind = 'good') AS good_lines
FROM classified
GROUP BY 1
