WITH winners AS @winning_uploads
SELECT *, NULL::BIGINT AS upload_id
FROM @clean_tickets
ANTI JOIN winners USING (etd_waybill_no, etd_ticket_no)
UNION ALL
SELECT COLUMNS('^etd_'), upload_id FROM winners WHERE kept
