-- Each search with its two texts split into terms, and its defaults filled in.
SELECT
    * EXCLUDE (from_text, to_text),
    regexp_extract_all(upper(coalesce(COLUMNS('_text$'), '')), '"([^"]*)"', 1) || string_split(
        replace(
            regexp_replace(upper(coalesce(COLUMNS('_text$'), '')), '"[^"]*"', ' ', 'g'), '"', ''
        ),
        ' '
    ),
    coalesce(sort_desc, false) AS descending,
    coalesce(page_length, 10)::BIGINT AS size,
    coalesce(page_no, 0) AS page
FROM pair_searches
