SELECT
    etd_waybill_no AS waybill_no,
    etd_trip_no AS trip_no,
    sum(people)::BIGINT AS passengers,
    sum(if(people = 0, 0, people * distance)) AS passenger_kms,
    sum(paid) AS earning,
    max(etd_route_kms) AS route_kms,
    if(route_kms > 0, passenger_kms / (route_kms::DOUBLE * 40), 0) AS load_factor,
    if(route_kms > 0, earning / route_kms, 0) AS earning_per_bus_km
FROM @ticket_facts
WHERE etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
GROUP BY 1, 2
