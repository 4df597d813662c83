WITH segments AS (
    SELECT
        route_ucode,
        stage_seq AS low_seq,
        lead(stage_seq) OVER (PARTITION BY route_ucode ORDER BY stage_seq) AS high_seq
    FROM route_stages
    QUALIFY high_seq IS NOT NULL
)
SELECT
    route_ucode,
    low_seq,
    high_seq,
    direction,
    count(people) AS n_tickets,
    coalesce(sum(people), 0)::BIGINT AS passengers
FROM (SELECT *, unnest(['UP', 'DOWN']) AS direction FROM segments)
LEFT JOIN @ridden_segments USING (route_ucode, low_seq, direction)
GROUP BY ALL
