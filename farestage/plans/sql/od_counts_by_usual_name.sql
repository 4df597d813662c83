WITH usual AS (SELECT DISTINCT stage_code, usual_name FROM @stage_name_variants), coded AS (
    SELECT
        * EXCLUDE (etd_from_stage_ucode, etd_to_stage_ucode),
        TRY_CAST(regexp_extract(COLUMNS('stage_ucode'), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT)
    FROM @clean_tickets
), renamed AS (
    SELECT
        coalesce(origin.usual_name, etd_from_stage_name) AS from_stage,
        coalesce(destination.usual_name, etd_to_stage_name) AS to_stage,
        from_stage <> etd_from_stage_name OR to_stage <> etd_to_stage_name AS changed,
        etd_ticket_no
    FROM coded
    LEFT JOIN usual AS origin ON origin.stage_code = etd_from_stage_ucode
    LEFT JOIN usual AS destination ON destination.stage_code = etd_to_stage_ucode
)
SELECT
    from_stage,
    to_stage,
    count(etd_ticket_no) AS ticket_count,
    count(etd_ticket_no) FILTER (changed) AS renamed_tickets
FROM renamed
GROUP BY ALL
