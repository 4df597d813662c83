SELECT row_number() OVER (ORDER BY ticket_count DESC, from_stage, to_stage) AS row_no, *
FROM @od_counts
