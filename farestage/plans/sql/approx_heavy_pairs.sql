SELECT
    from_stage,
    to_stage,
    ticket_count AS estimated_count,
    (sum(ticket_count) OVER ())::BIGINT AS total_tickets
FROM @od_counts
WHERE ticket_count > 0
QUALIFY ticket_count * 1000 >= total_tickets
