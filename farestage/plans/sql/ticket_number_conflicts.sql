SELECT
    etd_waybill_no AS waybill_no,
    etd_ticket_no AS ticket_no,
    sum(n)::BIGINT AS copies,
    count(*) AS versions,
    sum(n * paid) - max(paid) AS excess_amount
FROM (SELECT *, count(*) AS n FROM @ticket_facts GROUP BY ALL)
WHERE etd_waybill_no IS NOT NULL AND etd_ticket_no IS NOT NULL
GROUP BY 1, 2
HAVING copies > 1
