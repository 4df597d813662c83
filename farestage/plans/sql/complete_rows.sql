SELECT *
FROM tickets
WHERE etd_ticket_no <> '' AND etd_amount <> '' AND etd_kms <> ''
    AND etd_from_stage_name <> '' AND etd_to_stage_name <> ''
