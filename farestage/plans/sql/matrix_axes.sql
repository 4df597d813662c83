WITH pairs AS @od_counts
SELECT axis, stage, (row_number() OVER (PARTITION BY axis ORDER BY stage) - 1)::INTEGER AS position
FROM (
    SELECT 'row' AS axis, from_stage AS stage FROM pairs
    UNION SELECT 'column', to_stage FROM pairs
)
