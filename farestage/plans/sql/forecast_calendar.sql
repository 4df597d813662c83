SELECT *, last_date + step AS forecast_date
FROM (
    SELECT route_name, max(ticket_date) AS last_date, unnest(range(1, 31))::INTEGER AS step
    FROM @daily_route_totals
    GROUP BY route_name
)
