-- Every exported or uploaded row as cleaning reads it, with its raw text and whether it is kept.
WITH raw AS (
    SELECT source, upload_id, received_at, nullif(COLUMNS('^etd_.*'), '') AS "\0"
    FROM (
        SELECT 'export' AS source, * FROM tickets
        UNION ALL BY NAME SELECT 'upload' AS source, * FROM ticket_uploads
    )
), typed AS (
    SELECT
        source, upload_id, received_at,
        [*COLUMNS('^etd_')] AS raw_text,
        etd_ticket_no IS NOT NULL AS has_number,
        etd_final_depot_name, etd_cond_no, etd_drvr_no, etd_bus_no, etd_ticket_time,
        etd_ticket_date, etd_doc_no, etd_last_upd_date, etd_schd_name, etd_bus_type_name,
        etd_route_name, etd_route_no_ucode, etd_from_stage_ucode, etd_to_stage_ucode,
        etd_trip_direction, etd_ticket_name,
        upper(trim(COLUMNS('.*_stage_name'), ' ')),
        TRY_CAST(regexp_extract(COLUMNS([
            'etd_waybill_no', 'etd_etm_no', 'etd_trip_no', 'etd_route_no', 'etd_ticket_no',
            'etd_adult', 'etd_child', 'etd_lugg', 'etd_other', 'etd_rfid_slno', 'etd_rfid_cardno',
            'etd_gender', 'etd_age', 'etd_cash_or_card', 'etd_schd_no', 'etd_route_kms'
        ]), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(
            COLUMNS(['etd_amount', 'etd_rfid_bal_amt', 'etd_kms']),
            '^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *$', 1
        ) AS DOUBLE)
    FROM raw
)
SELECT
    source, upload_id, received_at, raw_text,
    coalesce(
        has_number AND etd_amount >= 0 AND etd_kms >= 0
            AND etd_from_stage_name IS NOT NULL AND etd_to_stage_name IS NOT NULL,
        false
    ) AS kept,
    etd_final_depot_name, etd_waybill_no, etd_etm_no, etd_cond_no, etd_drvr_no, etd_bus_no,
    etd_trip_no, etd_route_no, etd_ticket_no, etd_adult, etd_child, etd_lugg, etd_other,
    etd_ticket_time, etd_ticket_date, etd_amount, etd_doc_no, etd_last_upd_date, etd_rfid_slno,
    etd_rfid_cardno, etd_rfid_bal_amt, etd_gender, etd_age, etd_cash_or_card, etd_schd_no,
    etd_schd_name, etd_bus_type_name, etd_route_name, etd_route_no_ucode, etd_from_stage_name,
    etd_to_stage_name, etd_from_stage_ucode, etd_to_stage_ucode, etd_kms, etd_trip_direction,
    etd_ticket_name, etd_route_kms
FROM typed
