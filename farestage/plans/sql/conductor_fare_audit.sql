WITH checked AS (
    SELECT
        etd_cond_no AS conductor,
        greatest(min_fare, etd_kms * fare_per_km)
            * (coalesce(etd_adult, 0) + coalesce(etd_child, 0) / 2) - etd_amount AS unpaid
    FROM @ticket_facts
    ASOF JOIN (FROM bus_fares WHERE isfinite(fare_per_km) AND isfinite(min_fare))
        ON etd_bus_type_name = bus_type_name AND ticket_date >= valid_from
    WHERE etd_ticket_name = 'PASSENGER' AND isfinite(etd_amount) AND isfinite(etd_kms)
)
SELECT
    conductor,
    count(*) AS checked_tickets,
    count(*) FILTER (unpaid > 0.01) AS undercharged_tickets,
    undercharged_tickets / checked_tickets AS undercharged_share,
    sum(if(unpaid > 0.01, unpaid, 0)) AS shortfall
FROM checked
GROUP BY 1
