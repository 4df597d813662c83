SELECT
    route_name,
    ticket_date,
    coalesce(sum(etd_adult), 0)::BIGINT AS adults,
    coalesce(sum(etd_child), 0)::BIGINT AS children,
    sum(paid) AS amount,
    adults + children AS total_passengers
FROM @ticket_facts
WHERE route_name IS NOT NULL AND ticket_date IS NOT NULL
GROUP BY 1, 2
