WITH ends AS (
    SELECT
        unnest([etd_from_stage_ucode, etd_to_stage_ucode]) AS code,
        unnest([etd_from_stage_name, etd_to_stage_name]) AS stage_name
    FROM @clean_tickets
), spellings AS (
    SELECT
        TRY_CAST(regexp_extract(code, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT) AS stage_code,
        stage_name,
        count(*) AS uses
    FROM ends
    WHERE stage_code > 0
    GROUP BY ALL
)
SELECT
    *,
    first(stage_name) OVER (PARTITION BY stage_code ORDER BY uses DESC, stage_name) AS usual_name,
    uses / sum(uses) OVER (PARTITION BY stage_code) AS use_share
FROM spellings
