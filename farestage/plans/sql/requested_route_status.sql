SELECT
    request_id,
    route_name,
    if(count(ticket_date) > 0, 'ok', 'no_data') AS status,
    count(ticket_date)::INTEGER AS days_with_data,
    min(ticket_date) AS first_date,
    max(ticket_date) AS last_date,
    coalesce(sum(total_passengers), 0)::BIGINT AS total_passengers
FROM (
    SELECT request_id, coalesce(route_name, (SELECT min(from_stage) FROM @od_counts)) AS route_name
    FROM report_requests
)
LEFT JOIN @daily_route_totals USING (route_name)
GROUP BY 1, 2
