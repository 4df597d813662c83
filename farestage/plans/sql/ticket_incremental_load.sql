SELECT
    TRY_CAST(regexp_extract(etd_ticket_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS ticket_date,
    count(*) AS n_tickets,
    count(*) FILTER (source = 'upload') AS added_tickets,
    sum(if(isnan(etd_amount), 0, etd_amount)) AS amount
FROM (
    SELECT DISTINCT ON (raw_text) *
    FROM @judged_rows
    WHERE source IN ('export', 'upload') AND kept
    ORDER BY source
)
GROUP BY 1
