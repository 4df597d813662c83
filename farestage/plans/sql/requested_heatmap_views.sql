WITH cells AS @od_scaled_grid, requests AS (
    SELECT
        *,
        (SELECT count(DISTINCT row_pos) FROM cells) AS n_rows,
        (SELECT count(DISTINCT col_pos) FROM cells) AS n_cols
    FROM report_requests
), blocks AS (
    SELECT
        request_id,
        coalesce(start_row + if(start_row < 0, n_rows, 0), 0) AS top,
        coalesce(end_row + if(end_row < 0, n_rows, 0), 20) AS bottom,
        coalesce(start_col + if(start_col < 0, n_cols, 0), 0) AS leftmost,
        coalesce(end_col + if(end_col < 0, n_cols, 0), 20) AS rightmost
    FROM requests
)
SELECT request_id, cells.*
FROM blocks
JOIN cells ON row_pos >= top AND row_pos < bottom AND col_pos >= leftmost AND col_pos < rightmost
