-- Clean tickets with the derived values that most statements need. NaN amounts and kms are 0.
SELECT
    *,
    etd_route_name AS route_name,
    etd_from_stage_name AS from_stage,
    etd_to_stage_name AS to_stage,
    TRY_CAST(regexp_extract(etd_ticket_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS ticket_date,
    TRY_CAST(regexp_extract(etd_ticket_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME) AS clock,
    ticket_date + clock AS issue_time,
    coalesce(etd_adult, 0)::BIGINT + coalesce(etd_child, 0) AS people,
    if(isnan(etd_amount), 0, etd_amount) AS paid,
    if(isnan(etd_kms), 0, etd_kms) AS distance
FROM @clean_tickets
