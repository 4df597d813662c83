WITH RECURSIVE pairs AS @od_counts, links AS (
    SELECT stage, first(to_stage ORDER BY ticket_count DESC, to_stage) AS main_destination
    FROM (SELECT DISTINCT unnest([from_stage, to_stage]) AS stage FROM pairs)
    LEFT JOIN pairs ON from_stage = stage AND to_stage <> stage AND ticket_count > 0
    GROUP BY stage
), both_ways AS (
    SELECT stage AS here, main_destination AS there FROM links
    UNION SELECT main_destination, stage FROM links
), connected AS (
    SELECT stage, stage AS here FROM links
    UNION SELECT stage, there FROM connected JOIN both_ways USING (here) WHERE there IS NOT NULL
)
SELECT stage, main_destination, min(here) AS catchment, count(*) AS catchment_size
FROM links
JOIN connected USING (stage)
GROUP BY ALL
