SELECT from_stage, to_stage, count(etd_ticket_no) AS ticket_count
FROM @ticket_facts
GROUP BY ALL
