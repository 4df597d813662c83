SELECT
    route_name,
    count(*) AS n_tickets,
    count(*) FILTER (valid_from IS NULL) AS default_tickets,
    sum(paid / coalesce(fare_per_km, 1.5)) AS passenger_kilometers,
    sum(distance * coalesce(seats, 40)) AS capacity_kilometers,
    if(sum(distance) > 0, sum(paid) / sum(distance), 0) AS earning_per_km,
    if(capacity_kilometers > 0, passenger_kilometers / capacity_kilometers, 0) AS load_factor
FROM @ticket_facts
ASOF LEFT JOIN (FROM bus_fares WHERE isfinite(fare_per_km) AND fare_per_km > 0 AND seats > 0)
    ON etd_bus_type_name = bus_type_name AND ticket_date >= valid_from
GROUP BY 1
