WITH axes AS @matrix_axes, cells AS (
    SELECT
        origin.stage AS from_stage,
        destination.stage AS to_stage,
        coalesce(pairs.ticket_count, 0) AS ticket_count,
        origin.position AS row_pos,
        destination.position AS col_pos
    FROM axes AS origin
    JOIN axes AS destination ON origin.axis = 'row' AND destination.axis = 'column'
    LEFT JOIN @od_counts AS pairs
        ON pairs.from_stage = origin.stage AND pairs.to_stage = destination.stage
)
SELECT
    *,
    (ticket_count - min(ticket_count) OVER ())
        / nullif(max(ticket_count) OVER () - min(ticket_count) OVER (), 0) AS intensity
FROM cells
