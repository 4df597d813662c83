WITH matches AS (
    SELECT
        *,
        CASE sort_column
            WHEN 'to_stage' THEN to_stage
            WHEN 'passenger_count' THEN lpad(ticket_count::VARCHAR, 20, '0')
            ELSE from_stage
        END AS sort_key
    FROM @search_terms
    JOIN @od_counts
        ON list_bool_and([contains(from_stage, term) FOR term IN from_text])
        AND list_bool_and([contains(to_stage, term) FOR term IN to_text])
)
SELECT
    search_id,
    row_number() OVER (
        PARTITION BY search_id
        ORDER BY if(descending, sort_key, '') DESC, sort_key, from_stage, to_stage
    ) AS row_no,
    from_stage,
    to_stage,
    ticket_count AS passenger_count,
    count(*) OVER (PARTITION BY search_id) AS match_count
FROM matches
WHERE size > 0
QUALIFY (row_no - 1) // size = page
