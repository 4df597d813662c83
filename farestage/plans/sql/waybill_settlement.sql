SELECT
    etd_waybill_no AS waybill_no,
    count(DISTINCT etd_trip_no) AS trips,
    count(*) AS n_tickets,
    sum(people)::BIGINT AS passengers,
    sum(if(etd_cash_or_card = 0, paid, 0)) AS cash_amount,
    sum(if(etd_cash_or_card = 1, paid, 0)) AS card_amount,
    sum(if(etd_cash_or_card IN (0, 1), 0, paid)) AS other_amount,
    min(issue_time) AS first_issue,
    max(issue_time) AS last_issue
FROM @ticket_facts
WHERE etd_waybill_no IS NOT NULL
GROUP BY 1
