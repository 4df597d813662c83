SELECT stage AS from_stage, position AS row_pos, position = 0 AS is_default
FROM @matrix_axes
WHERE axis = 'row'
