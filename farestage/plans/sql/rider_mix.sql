WITH described AS (
    SELECT
        route_name,
        paid,
        coalesce(etd_ticket_name, 'unknown') AS ticket_kind,
        CASE etd_cash_or_card WHEN 0 THEN 'cash' WHEN 1 THEN 'card' ELSE 'unknown' END AS payment,
        if(etd_gender > 0, etd_gender::VARCHAR, 'unknown') AS gender,
        if(etd_age BETWEEN 1 AND 119, (etd_age // 10 * 10)::VARCHAR, 'unknown') AS age_band
    FROM @ticket_facts
    WHERE route_name IS NOT NULL
)
SELECT
    route_name,
    facet,
    category,
    count(*) AS n_tickets,
    sum(paid) AS earning,
    n_tickets / sum(n_tickets) OVER (PARTITION BY route_name, facet) AS ticket_share
FROM described UNPIVOT (category FOR facet IN (ticket_kind, payment, gender, age_band))
GROUP BY 1, 2, 3
