SELECT
    etd_final_depot_name AS depot_name,
    CASE
        WHEN list_count(list_select(raw_text, [9, 16, 30, 31, 34])) < 5 THEN 'incomplete'
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN etd_amount IS NULL THEN 'unreadable_amount'
        WHEN etd_amount < 0 THEN 'negative_amount'
        WHEN etd_kms IS NULL THEN 'unreadable_kms'
        WHEN etd_kms < 0 THEN 'negative_kms'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_text) AS copy_no
    FROM @judged_rows
    WHERE source = 'export'
)
GROUP BY ALL
