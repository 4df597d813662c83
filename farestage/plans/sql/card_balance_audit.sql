WITH single_uses AS (
    SELECT *
    FROM (
        SELECT DISTINCT etd_rfid_cardno AS card_no, etd_rfid_slno, etd_amount, etd_rfid_bal_amt
        FROM @clean_tickets
        WHERE etd_rfid_cardno > 0 AND etd_rfid_slno IS NOT NULL
            AND isfinite(etd_amount) AND isfinite(etd_rfid_bal_amt)
    )
    QUALIFY count(*) OVER (PARTITION BY card_no, etd_rfid_slno) = 1
), surpluses AS (
    SELECT
        card_no,
        CASE WHEN lag(etd_rfid_slno) OVER by_counter + 1 = etd_rfid_slno
            THEN etd_rfid_bal_amt + etd_amount - lag(etd_rfid_bal_amt) OVER by_counter
        END AS surplus
    FROM single_uses
    WINDOW by_counter AS (PARTITION BY card_no ORDER BY etd_rfid_slno)
)
SELECT
    card_no,
    count(*) AS uses,
    count(surplus) AS checked_uses,
    count(*) FILTER (surplus > 0.005) AS top_ups,
    sum(if(surplus > 0.005, surplus, 0)) AS top_up_amount,
    count(*) FILTER (surplus < -0.005) AS losses,
    sum(if(surplus < -0.005, -surplus, 0)) AS loss_amount
FROM surpluses
GROUP BY 1
