SELECT
    CASE grouping(etd_final_depot_name, etd_bus_type_name, route_name)
        WHEN 7 THEN 'network' WHEN 3 THEN 'depot' WHEN 1 THEN 'bus_type' ELSE 'route'
    END AS group_level,
    etd_final_depot_name AS depot_name,
    etd_bus_type_name AS bus_type_name,
    route_name,
    count(*) AS n_tickets,
    coalesce(sum(paid), 0) AS earning,
    coalesce(sum(distance), 0) AS kms,
    earning / 1.5 AS passenger_kilometers,
    kms * 40 AS capacity_kilometers,
    if(kms > 0, earning / kms, 0) AS earning_per_km,
    if(kms > 0, passenger_kilometers / capacity_kilometers, 0) AS load_factor
FROM @ticket_facts
GROUP BY ROLLUP (etd_final_depot_name, etd_bus_type_name, route_name)
