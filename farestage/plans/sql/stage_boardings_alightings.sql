WITH dated AS (SELECT * FROM @ticket_facts WHERE ticket_date IS NOT NULL)
SELECT
    stage,
    ticket_date,
    sum(getting_on)::BIGINT AS boardings,
    sum(getting_off)::BIGINT AS alightings,
    alightings - boardings AS net_inflow
FROM (
    SELECT from_stage AS stage, ticket_date, people AS getting_on, 0 AS getting_off FROM dated
    UNION ALL SELECT to_stage, ticket_date, 0, people FROM dated
)
GROUP BY 1, 2
