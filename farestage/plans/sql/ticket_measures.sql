SELECT
    etd_waybill_no,
    etd_ticket_no,
    etd_adult::BIGINT + etd_child AS total_passengers,
    etd_amount / 1.5 AS passenger_kilometers,
    etd_kms * 40 AS capacity_kilometers
FROM @clean_tickets
