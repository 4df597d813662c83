SELECT
    nullif(etd_ticket_date, '') AS etd_ticket_date,
    TRY_CAST(regexp_extract(etd_ticket_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS ticket_date,
    count(*) AS row_count
FROM tickets
GROUP BY 1, 2
