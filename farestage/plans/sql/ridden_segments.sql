-- One row for each ticket and each segment that it rides.
WITH stops AS (
    SELECT route_ucode, stage_ucode, min(stage_seq) AS seq FROM route_stages GROUP BY ALL
)
SELECT
    segment.route_ucode,
    segment.stage_seq AS low_seq,
    if(boards.seq < alights.seq, 'UP', 'DOWN') AS direction,
    etd_waybill_no AS waybill_no,
    etd_trip_no AS trip_no,
    people
FROM @ticket_facts
JOIN stops AS boards
    ON boards.route_ucode = etd_route_no_ucode AND boards.stage_ucode = etd_from_stage_ucode
JOIN stops AS alights
    ON alights.route_ucode = etd_route_no_ucode AND alights.stage_ucode = etd_to_stage_ucode
JOIN route_stages AS segment
    ON segment.route_ucode = etd_route_no_ucode
    AND segment.stage_seq >= least(boards.seq, alights.seq)
    AND segment.stage_seq < greatest(boards.seq, alights.seq)
