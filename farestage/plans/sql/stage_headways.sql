WITH calls AS (
    SELECT from_stage, min(issue_time) AS called
    FROM @ticket_facts
    WHERE issue_time IS NOT NULL AND etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
    GROUP BY etd_waybill_no, etd_trip_no, from_stage
), spacing AS (
    SELECT from_stage, date_diff('minute', lag(called) OVER same_day, called) AS gap
    FROM calls
    WINDOW same_day AS (PARTITION BY from_stage, called::DATE ORDER BY called)
)
SELECT
    from_stage,
    count(*) AS gaps,
    avg(gap) AS mean_gap_minutes,
    max(gap)::INTEGER AS max_gap_minutes,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_minutes
FROM spacing
WHERE gap IS NOT NULL
GROUP BY 1
