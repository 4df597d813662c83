SELECT * REPLACE (
    upper(trim(nullif(etd_from_stage_name, ''), ' ')) AS etd_from_stage_name,
    upper(trim(nullif(etd_to_stage_name, ''), ' ')) AS etd_to_stage_name
)
FROM tickets
