SELECT * EXCLUDE (pattern) REPLACE (
    TRY_CAST(regexp_extract(etd_amount, pattern, 1) AS DOUBLE) AS etd_amount,
    TRY_CAST(regexp_extract(etd_rfid_bal_amt, pattern, 1) AS DOUBLE) AS etd_rfid_bal_amt,
    TRY_CAST(regexp_extract(etd_kms, pattern, 1) AS DOUBLE) AS etd_kms
)
FROM (
    SELECT *, '^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *$' AS pattern
    FROM tickets
)
