WITH neighbours AS (
    SELECT
        etd_waybill_no AS waybill_no,
        etd_ticket_no AS below,
        lead(etd_ticket_no) OVER (PARTITION BY etd_waybill_no ORDER BY etd_ticket_no) AS above
    FROM @rows_with_integers
    WHERE etd_waybill_no IS NOT NULL AND etd_ticket_no IS NOT NULL
)
SELECT
    waybill_no,
    below + 1 AS gap_start,
    above - 1 AS gap_end,
    above::BIGINT - below - 1 AS missing_count
FROM neighbours
WHERE missing_count > 0
