SELECT * FROM @od_scaled_grid WHERE row_pos < 20 AND col_pos < 20
