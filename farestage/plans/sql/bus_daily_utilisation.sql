WITH runs AS (
    SELECT
        etd_bus_no AS bus_no,
        min(ticket_date) AS service_date,
        coalesce(max(etd_route_kms) FILTER (etd_route_kms > 0), 0) AS trip_kms,
        sum(people) AS people,
        sum(paid) AS paid
    FROM @ticket_facts
    WHERE etd_bus_no IS NOT NULL AND etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
    GROUP BY etd_bus_no, etd_waybill_no, etd_trip_no
)
SELECT
    bus_no,
    service_date,
    count(*) AS trips,
    sum(trip_kms)::BIGINT AS bus_kms,
    sum(people)::BIGINT AS passengers,
    sum(paid) AS earning,
    if(bus_kms > 0, earning / bus_kms, 0) AS earning_per_bus_km
FROM runs
WHERE service_date IS NOT NULL
GROUP BY 1, 2
