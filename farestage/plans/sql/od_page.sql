SELECT
    row_number() OVER (ORDER BY from_stage, to_stage) AS row_no,
    from_stage,
    to_stage,
    ticket_count AS passenger_count,
    count(*) OVER () AS match_count
FROM @od_counts
QUALIFY row_no <= 10
