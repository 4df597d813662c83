WITH corrected AS (
    SELECT
        etd_route_name AS route_name,
        TRY_CAST(regexp_extract(etd_ticket_date, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS ticket_date,
        sum(coalesce(etd_adult, 0)::BIGINT + coalesce(etd_child, 0))::BIGINT AS passengers_after,
        sum(if(isnan(etd_amount), 0, etd_amount)) AS amount_after
    FROM @ticket_corrections_upsert
    WHERE route_name IS NOT NULL AND ticket_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    route_name,
    ticket_date,
    total_passengers AS passengers_before,
    passengers_after,
    amount AS amount_before,
    amount_after
FROM @daily_route_totals
FULL JOIN corrected USING (route_name, ticket_date)
