SELECT
    from_stage,
    (row_number() OVER (PARTITION BY from_stage ORDER BY ticket_count DESC, to_stage))::INTEGER
        AS destination_rank,
    to_stage,
    ticket_count,
    ticket_count / sum(ticket_count) OVER (PARTITION BY from_stage) AS origin_share
FROM @od_counts
WHERE ticket_count > 0
QUALIFY destination_rank <= 5
