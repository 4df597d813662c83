WITH timed AS (
    SELECT *, if(isodow(ticket_date) >= 6, 'weekend', 'weekday') AS day_type
    FROM @ticket_facts
    WHERE issue_time IS NOT NULL
)
SELECT
    day_type,
    hour(clock)::INTEGER AS hour_of_day,
    from_stage,
    to_stage,
    count(etd_ticket_no) AS ticket_count,
    sum(people)::BIGINT AS passengers,
    passengers / any_value(n_days) AS passengers_per_day
FROM timed
JOIN (SELECT day_type, count(DISTINCT ticket_date) AS n_days FROM timed GROUP BY 1) USING (day_type)
GROUP BY 1, 2, 3, 4
