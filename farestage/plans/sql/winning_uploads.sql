-- The latest upload of each waybill and ticket number.
SELECT *, count(*) OVER same_ticket AS uploads
FROM @judged_rows
WHERE source = 'upload' AND etd_waybill_no IS NOT NULL AND etd_ticket_no IS NOT NULL
WINDOW same_ticket AS (PARTITION BY etd_waybill_no, etd_ticket_no)
QUALIFY row_number() OVER (same_ticket ORDER BY received_at DESC, upload_id DESC) = 1
