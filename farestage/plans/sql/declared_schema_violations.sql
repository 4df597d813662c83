WITH declared AS (
    SELECT
        column_name AS field_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'DATE' THEN 'date'
            ELSE if(column_name = 'etd_ticket_time', 'time', 'string')
        END AS declared_type
    FROM (DESCRIBE FROM @declared_schema_apply)
), texts AS (
    SELECT field_name, written, count(*) AS n
    FROM (UNPIVOT tickets ON COLUMNS(*) INTO NAME field_name VALUE written)
    WHERE written <> ''
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        CASE declared_type
            WHEN 'integer' THEN regexp_full_match(written, ' *[+-]?[0-9]+ *')
                AND TRY_CAST(written AS INTEGER) IS NOT NULL
            WHEN 'number' THEN regexp_full_match(
                written, ' *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *'
            )
            WHEN 'date' THEN regexp_full_match(written, '\d{4}-\d\d-\d\d')
                AND TRY_CAST(written AS DATE) IS NOT NULL
            WHEN 'time' THEN regexp_full_match(written, '([01][0-9]|2[0-3]):[0-5][0-9]')
            ELSE true
        END AS fits
    FROM declared
    LEFT JOIN texts USING (field_name)
)
SELECT
    field_name,
    declared_type,
    (SELECT count(*) FROM tickets) - coalesce(sum(n), 0)::BIGINT AS missing_count,
    coalesce(sum(n) FILTER (NOT fits), 0)::BIGINT AS invalid_count,
    coalesce(sum(n) FILTER (fits), 0)::BIGINT AS valid_count,
    count(written) AS distinct_count,
    first(written ORDER BY n DESC, written) FILTER (NOT fits) AS commonest_invalid
FROM judged
GROUP BY 1, 2
