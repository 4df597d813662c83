SELECT
    row_no::INTEGER AS pair_rank,
    from_stage,
    to_stage,
    ticket_count,
    ticket_count / nullif(sum(ticket_count) OVER (), 0) AS ticket_share
FROM @pairs_by_traffic
QUALIFY row_no <= 100
