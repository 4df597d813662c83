WITH weekly AS (
    SELECT date_trunc('week', ticket_date)::DATE AS week_start, from_stage, to_stage, count(*) AS n
    FROM @ticket_facts
    WHERE etd_ticket_no IS NOT NULL AND ticket_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start,
    from_stage,
    to_stage,
    coalesce(this_week.n, 0) AS ticket_count,
    coalesce(week_before.n, 0) AS previous_count,
    (ticket_count - previous_count) / week_before.n AS growth
FROM weekly AS this_week
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) AS week_before
    USING (week_start, from_stage, to_stage)
WHERE week_start > (SELECT min(week_start) FROM weekly)
    AND week_start <= (SELECT max(week_start) FROM weekly)
