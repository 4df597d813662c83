SELECT
    from_stage,
    to_stage,
    stored_id,
    coalesce(stored_count, 0) AS previous_count,
    coalesce(ticket_count, 0) AS added_count,
    previous_count + added_count AS passenger_count,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN added_count > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT from_stage, to_stage, min(id) AS stored_id, sum(passenger_count)::BIGINT AS stored_count
    FROM stored_pairs
    GROUP BY ALL
)
FULL JOIN @od_counts USING (from_stage, to_stage)
