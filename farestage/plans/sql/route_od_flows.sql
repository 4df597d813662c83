SELECT
    route_name,
    from_stage,
    to_stage,
    count(etd_ticket_no) AS ticket_count,
    sum(people)::BIGINT AS passengers,
    sum(paid) AS earning,
    ticket_count / nullif(sum(ticket_count) OVER (PARTITION BY route_name), 0) AS route_share,
    ticket_count / nullif(sum(ticket_count) OVER (PARTITION BY from_stage, to_stage), 0)
        AS pair_share
FROM @ticket_facts
WHERE route_name IS NOT NULL
GROUP BY 1, 2, 3
