WITH daily AS (
    SELECT route_name, ticket_date, sum(paid) AS earning, sum(distance) AS kms
    FROM @ticket_facts
    WHERE route_name IS NOT NULL AND ticket_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    if(kms > 0, earning / kms, 0) AS earning_per_km,
    sum(earning) OVER trailing_week AS earning_7d,
    sum(kms) OVER trailing_week AS kms_7d,
    if(kms_7d > 0, earning_7d / kms_7d, 0) AS earning_per_km_7d,
    if(kms_7d > 0, (earning_7d / 1.5) / (kms_7d * 40), 0) AS load_factor_7d
FROM daily
WINDOW trailing_week AS (
    PARTITION BY route_name ORDER BY ticket_date RANGE INTERVAL 6 DAYS PRECEDING
)
