WITH calls AS (
    SELECT
        etd_schd_no AS schedule_no,
        etd_trip_no AS trip_no,
        from_stage,
        min(issue_time)::TIME AS called
    FROM @ticket_facts
    WHERE issue_time IS NOT NULL
        AND from_stage <> ''
        AND COLUMNS('etd_(schd|waybill|trip)_no') IS NOT NULL
    GROUP BY etd_schd_no, etd_waybill_no, etd_trip_no, from_stage
), deviations AS (
    SELECT *, (date_diff('minute', usual, called) + 2160) % 1440 - 720 AS late_by
    FROM (SELECT DISTINCT * EXCLUDE (called), called AS usual FROM calls)
    JOIN calls USING (schedule_no, trip_no, from_stage)
)
SELECT
    schedule_no,
    trip_no,
    from_stage,
    count(*) AS calls,
    left(usual::VARCHAR, 5) AS usual_time,
    avg(abs(late_by)) AS mean_deviation_minutes,
    count(*) FILTER (late_by < -5) AS early_calls,
    count(*) FILTER (late_by > 5) AS late_calls
FROM deviations
GROUP BY schedule_no, trip_no, from_stage, usual
QUALIFY row_number() OVER (
    PARTITION BY schedule_no, trip_no, from_stage ORDER BY sum(abs(late_by)), usual
) = 1
