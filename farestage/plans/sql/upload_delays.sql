SELECT
    etd_final_depot_name AS depot_name,
    (
        TRY_CAST(regexp_extract(etd_last_upd_date, '^\d{4}-\d\d-\d\d$') AS DATE) - ticket_date
    )::INTEGER AS delay_days,
    count(*) AS n_tickets,
    sum(n_tickets) OVER (PARTITION BY depot_name ORDER BY delay_days)
        / sum(n_tickets) OVER (PARTITION BY depot_name) AS uploaded_share
FROM @ticket_facts
WHERE delay_days IS NOT NULL
GROUP BY 1, 2
