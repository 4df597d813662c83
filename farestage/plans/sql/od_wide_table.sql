SELECT from_stage, row_pos, list(ticket_count ORDER BY col_pos) AS ticket_counts
FROM @od_scaled_grid
GROUP BY ALL
