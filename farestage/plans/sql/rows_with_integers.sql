WITH typed AS (
    SELECT
        etd_final_depot_name, etd_cond_no, etd_drvr_no, etd_bus_no, etd_ticket_time,
        etd_ticket_date, etd_amount, etd_doc_no, etd_last_upd_date, etd_rfid_bal_amt,
        etd_schd_name, etd_bus_type_name, etd_route_name, etd_route_no_ucode, etd_from_stage_name,
        etd_to_stage_name, etd_from_stage_ucode, etd_to_stage_ucode, etd_kms, etd_trip_direction,
        etd_ticket_name,
        TRY_CAST(regexp_extract(COLUMNS([
            'etd_waybill_no', 'etd_etm_no', 'etd_trip_no', 'etd_route_no', 'etd_ticket_no',
            'etd_adult', 'etd_child', 'etd_lugg', 'etd_other', 'etd_rfid_slno', 'etd_rfid_cardno',
            'etd_gender', 'etd_age', 'etd_cash_or_card', 'etd_schd_no', 'etd_route_kms'
        ]), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
    FROM tickets
)
SELECT
    etd_final_depot_name, etd_waybill_no, etd_etm_no, etd_cond_no, etd_drvr_no, etd_bus_no,
    etd_trip_no, etd_route_no, etd_ticket_no, etd_adult, etd_child, etd_lugg, etd_other,
    etd_ticket_time, etd_ticket_date, etd_amount, etd_doc_no, etd_last_upd_date, etd_rfid_slno,
    etd_rfid_cardno, etd_rfid_bal_amt, etd_gender, etd_age, etd_cash_or_card, etd_schd_no,
    etd_schd_name, etd_bus_type_name, etd_route_name, etd_route_no_ucode, etd_from_stage_name,
    etd_to_stage_name, etd_from_stage_ucode, etd_to_stage_ucode, etd_kms, etd_trip_direction,
    etd_ticket_name, etd_route_kms
FROM typed
