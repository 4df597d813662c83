WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order AS leg_no,
        from_stage = lag(to_stage) OVER in_order
            AND issue_time <= lag(issue_time) OVER in_order + INTERVAL 90 MINUTES AS continues
    FROM (
        SELECT DISTINCT etd_rfid_cardno AS card_no, issue_time, from_stage, to_stage
        FROM @ticket_facts
        WHERE etd_rfid_cardno > 0 AND issue_time IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY card_no ORDER BY issue_time, from_stage, to_stage)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY card_no ORDER BY leg_no) AS journey_no
    FROM marked
)
SELECT
    from_stage,
    to_stage,
    count(*) AS journeys,
    count(*) FILTER (n_legs > 1) AS transfer_journeys,
    sum(n_legs)::BIGINT AS legs
FROM (
    SELECT
        arg_min(from_stage, leg_no) AS from_stage,
        arg_max(to_stage, leg_no) AS to_stage,
        count(*) AS n_legs
    FROM numbered
    GROUP BY card_no, journey_no
)
GROUP BY 1, 2
