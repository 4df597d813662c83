WITH centred AS (
    SELECT *, difference - avg(difference) OVER (PARTITION BY route_name) AS change
    FROM @daily_route_series
    WHERE difference IS NOT NULL
), routes AS (
    SELECT route_name, count(*)::INTEGER AS n_differences, sum(change * change) AS squares
    FROM centred
    GROUP BY 1
)
SELECT
    route_name,
    (later.ticket_date - earlier.ticket_date)::INTEGER AS lag_days,
    n_differences,
    sum(earlier.change * later.change) / nullif(any_value(squares), 0) AS autocorrelation
FROM centred AS earlier
JOIN centred AS later USING (route_name)
JOIN routes USING (route_name)
WHERE lag_days BETWEEN 1 AND 14
GROUP BY 1, 2, 3
