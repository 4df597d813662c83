WITH own AS (
    SELECT
        *,
        coalesce(
            ticket_date,
            try_strptime(regexp_extract(etd_ticket_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
        ) AS written_day,
        if(year(written_day) > 0, written_day, NULL) AS own_day
    FROM @ticket_facts
), trips AS (
    SELECT etd_waybill_no, etd_trip_no, min(own_day) AS trip_day
    FROM own
    GROUP BY ALL
    HAVING count(DISTINCT own_day) = 1
)
SELECT
    route_name,
    coalesce(own_day, trip_day) AS ticket_date,
    CASE
        WHEN own_day = own.ticket_date THEN 'yyyy-MM-dd'
        WHEN own_day IS NOT NULL THEN 'dd/MM/yyyy'
        WHEN trip_day IS NOT NULL THEN 'trip'
        ELSE 'undated'
    END AS date_source,
    count(*) AS n_tickets,
    sum(people)::BIGINT AS total_passengers,
    sum(paid) AS amount
FROM own
LEFT JOIN trips USING (etd_waybill_no, etd_trip_no)
GROUP BY 1, 2, 3
