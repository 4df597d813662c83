SELECT
    route_name,
    first(route_name) OVER (alike ORDER BY count(*) DESC, route_name) AS usual_name,
    count(*) AS n_tickets,
    count(*) / sum(count(*)) OVER alike AS ticket_share
FROM @ticket_facts
GROUP BY route_name
WINDOW alike AS (PARTITION BY regexp_extract_all(upper(route_name), '\S+'))
QUALIFY route_name <> usual_name
