WITH by_minute AS (
    SELECT route_name, etd_ticket_time, clock, sum(people)::BIGINT AS people
    FROM @ticket_facts
    WHERE route_name IS NOT NULL AND clock IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT route_name, opening.etd_ticket_time, opening.people, sum(later.people)::BIGINT AS in_hour
    FROM by_minute AS opening
    JOIN by_minute AS later USING (route_name)
    WHERE (date_diff('minute', opening.clock, later.clock) + 1440) % 1440 < 60
    GROUP BY ALL
)
SELECT
    route_name,
    first(etd_ticket_time ORDER BY in_hour DESC, etd_ticket_time) AS peak_start,
    max(in_hour) AS peak_passengers,
    sum(people)::BIGINT AS total_passengers,
    if(total_passengers > 0, peak_passengers / total_passengers, NULL) AS peak_share
FROM windows
GROUP BY 1
