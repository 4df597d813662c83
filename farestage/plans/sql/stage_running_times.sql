WITH calls AS (
    SELECT route_name, (etd_waybill_no, etd_trip_no) AS trip, from_stage, min(issue_time) AS called
    FROM @ticket_facts
    WHERE route_name IS NOT NULL AND issue_time IS NOT NULL
        AND etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
    GROUP BY ALL
), lone_calls AS (
    SELECT *, dense_rank() OVER (PARTITION BY route_name, trip ORDER BY called) AS call_no
    FROM calls
    QUALIFY count(*) OVER (PARTITION BY route_name, trip, called) = 1
)
SELECT
    route_name,
    here.from_stage,
    there.from_stage AS to_stage,
    count(*) AS runs,
    min(date_diff('minute', here.called, there.called)) AS fastest_minutes,
    avg(date_diff('minute', here.called, there.called)) AS mean_minutes,
    max(date_diff('minute', here.called, there.called)) AS slowest_minutes
FROM lone_calls AS here
JOIN lone_calls AS there USING (route_name, trip)
WHERE there.call_no = here.call_no + 1
GROUP BY ALL
