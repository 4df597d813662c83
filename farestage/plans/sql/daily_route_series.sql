WITH daily AS @daily_route_totals, calendar AS (
    SELECT
        route_name,
        unnest(generate_series(min(ticket_date), max(ticket_date), INTERVAL 1 DAY))::DATE
            AS ticket_date
    FROM daily
    GROUP BY route_name
), filled AS (
    SELECT route_name, ticket_date, coalesce(total_passengers, 0) AS total_passengers
    FROM calendar
    LEFT JOIN daily USING (route_name, ticket_date)
)
SELECT
    *,
    total_passengers - lag(total_passengers) OVER (PARTITION BY route_name ORDER BY ticket_date)
        AS difference
FROM filled
