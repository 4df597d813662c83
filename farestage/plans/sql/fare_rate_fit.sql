SELECT
    etd_bus_type_name AS bus_type_name,
    date_trunc('month', ticket_date)::DATE AS month_start,
    count(*) AS n_tickets,
    if(count(DISTINCT etd_kms) > 1, regr_intercept(etd_amount, etd_kms), NULL) AS base_fare,
    if(count(DISTINCT etd_kms) > 1, regr_slope(etd_amount, etd_kms), NULL) AS fare_per_km
FROM @ticket_facts
WHERE etd_ticket_name = 'PASSENGER'
    AND etd_adult = 1 AND coalesce(etd_child, 0) = 0 AND coalesce(etd_lugg, 0) = 0
    AND isfinite(etd_amount) AND etd_amount > 0 AND isfinite(etd_kms) AND etd_kms > 0
    AND etd_kms <= etd_route_kms::BIGINT + 1
    AND etd_bus_type_name IS NOT NULL AND ticket_date IS NOT NULL
GROUP BY 1, 2
