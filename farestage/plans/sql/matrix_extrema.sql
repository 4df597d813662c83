SELECT
    count(DISTINCT row_pos) AS n_rows,
    count(DISTINCT col_pos) AS n_cols,
    min(ticket_count) AS smallest,
    max(ticket_count) AS largest
FROM @od_scaled_grid
