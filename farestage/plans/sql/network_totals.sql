SELECT count(*) AS n_tickets, coalesce(sum(paid), 0) AS earning, coalesce(sum(distance), 0) AS kms
FROM @ticket_facts
