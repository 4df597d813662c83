-- The true counts that the card-holder estimates must come close to.
SELECT route_name, week_start, count(*) AS card_tickets, count(DISTINCT etd_rfid_cardno) AS riders
FROM (SELECT *, date_trunc('week', ticket_date)::DATE AS week_start FROM @ticket_facts)
WHERE route_name IS NOT NULL AND ticket_date IS NOT NULL AND etd_rfid_cardno > 0
GROUP BY CUBE (route_name, week_start)
HAVING card_tickets > 0
