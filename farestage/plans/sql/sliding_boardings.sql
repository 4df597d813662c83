SELECT from_stage, window_start, count(*) AS n_tickets, sum(people)::BIGINT AS boardings
FROM (
    SELECT
        from_stage,
        people,
        time_bucket(INTERVAL 15 MINUTES, issue_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM @ticket_facts
    WHERE issue_time IS NOT NULL
)
GROUP BY ALL
