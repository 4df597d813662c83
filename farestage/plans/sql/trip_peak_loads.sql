SELECT
    route_ucode,
    waybill_no,
    trip_no,
    max(aboard) AS peak_load,
    first(low_seq ORDER BY aboard DESC, low_seq) AS peak_seq,
    count(*) FILTER (aboard > 40) AS crowded_segments
FROM (
    SELECT route_ucode, waybill_no, trip_no, low_seq, sum(people)::BIGINT AS aboard
    FROM @ridden_segments
    WHERE waybill_no IS NOT NULL AND trip_no IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
