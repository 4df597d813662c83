SELECT
    etd_waybill_no AS waybill_no,
    etd_ticket_no AS ticket_no,
    uploads,
    upload_id,
    received_at,
    etd_amount AS amount,
    NOT kept AS voided
FROM @winning_uploads
