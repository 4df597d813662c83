WITH sides AS (
    SELECT 'before' AS side, * FROM @clean_tickets
    UNION ALL
    SELECT 'after', * EXCLUDE (upload_id) FROM @ticket_corrections_upsert
), totals AS (
    SELECT
        side,
        coalesce(sum(if(isnan(etd_amount), 0, etd_amount)), 0) AS earning,
        coalesce(sum(if(isnan(etd_kms), 0, etd_kms)), 0) AS kms
    FROM (VALUES ('before'), ('after')) AS named (side)
    LEFT JOIN sides USING (side)
    GROUP BY side
), measures AS (
    SELECT
        'figure' AS section,
        unnest(['load_factor', 'passenger_kilometers', 'capacity_kilometers', 'earning_per_km'])
            AS item,
        NULL::VARCHAR AS to_stage,
        side,
        unnest([
            if(kms > 0, earning / kms / 60, 0), earning / 1.5, kms * 40, if(kms > 0, earning / kms, 0)
        ]) AS measure
    FROM totals
    UNION ALL
    SELECT 'pair', etd_from_stage_name, etd_to_stage_name, side, count(etd_ticket_no)
    FROM sides
    GROUP BY ALL
)
SELECT
    section,
    item,
    to_stage,
    max(measure) FILTER (side = 'before') AS value_before,
    max(measure) FILTER (side = 'after') AS value_after
FROM measures
GROUP BY ALL
HAVING section = 'figure' OR value_before IS DISTINCT FROM value_after
UNION ALL
SELECT 'route', route_name, NULL, sum(passengers_before), sum(passengers_after)
FROM @daily_totals_backfill
GROUP BY route_name
HAVING bool_or(coalesce(passengers_before, 0) <> coalesce(passengers_after, 0))
    OR arg_min(passengers_before + passengers_after IS NULL, ticket_date)
    OR arg_max(passengers_before + passengers_after IS NULL, ticket_date)
