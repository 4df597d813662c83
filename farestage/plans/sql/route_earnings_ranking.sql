WITH routes AS (
    SELECT
        route_name,
        sum(paid) AS earning,
        if(sum(distance) > 0, earning / sum(distance), 0) AS earning_per_km
    FROM @ticket_facts
    WHERE route_name IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    row_number() OVER ranking AS earning_rank,
    earning / nullif(sum(earning) OVER (), 0) AS earning_share,
    sum(earning) OVER ranking / nullif(sum(earning) OVER (), 0) AS cumulative_share
FROM routes
WINDOW ranking AS (ORDER BY round(earning, 2) DESC, route_name)
