WITH levels AS (
    SELECT *, count(*) OVER weekday AS n, median(total_passengers) OVER weekday AS usual_passengers
    FROM @daily_route_series
    WINDOW weekday AS (PARTITION BY route_name, isodow(ticket_date))
)
SELECT
    route_name,
    ticket_date,
    total_passengers,
    usual_passengers,
    median(abs(total_passengers - usual_passengers))
        OVER (PARTITION BY route_name, isodow(ticket_date)) AS spread,
    (total_passengers - usual_passengers) / spread AS score
FROM levels
QUALIFY n >= 4 AND spread > 0 AND abs(total_passengers - usual_passengers) > 5 * spread
