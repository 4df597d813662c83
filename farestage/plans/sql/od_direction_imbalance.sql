SELECT
    least(from_stage, to_stage) AS stage_a,
    greatest(from_stage, to_stage) AS stage_b,
    count(*) FILTER (from_stage < to_stage) AS a_to_b,
    count(*) FILTER (from_stage > to_stage) AS b_to_a,
    (a_to_b - b_to_a) / count(*) AS imbalance
FROM @ticket_facts
WHERE etd_ticket_no IS NOT NULL AND from_stage <> to_stage
GROUP BY 1, 2
