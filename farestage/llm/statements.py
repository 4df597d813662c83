"""Reference implementations of three corpus jobs in DuckDB SQL.

Tests check the jobs against these queries. The queries assume unique, non-null ids and use the jobs'
default parameters. They compare full strings and all pairs, favouring clarity over scalability.
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM lowered)
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sets AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sets AS a JOIN sets AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       min(one) AS component_id,
       doc_id = min(one) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id, size
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.one = reached.vec_id) AS n_links,
       min(one) AS component_id,
       vec_id = min(one) AS kept
FROM reached
GROUP BY vec_id
"""

REPEATED_STRING_REMOVAL_SQL = """
WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
strings AS (
    SELECT doc_id, start, bytes[start + 1 : start + 200] AS string
    FROM (SELECT *, unnest(range(octet_length(bytes) - 199)) AS start FROM texts)
),
stops AS (
    (
        SELECT doc_id, start AS stop, true AS is_repeat
        FROM strings
        QUALIFY count(*) OVER (PARTITION BY string) > 1
    )
    UNION ALL
    SELECT doc_id, octet_length(bytes), false FROM texts
),
-- What remains runs from the end of one repeated string to the next one, or to the end of the text.
remains AS (
    SELECT *, lag(stop + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY stop) AS start
    FROM stops
    QUALIFY start = 0 OR start < stop
)
SELECT doc_id,
       octet_length(bytes) AS n_bytes,
       (octet_length(bytes) - sum(stop - start))::BIGINT AS n_removed,
       count(*) FILTER (is_repeat) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[start + 1 : stop]), '' ORDER BY start))) AS kept_sha256
FROM texts JOIN remains USING (doc_id)
GROUP BY doc_id, bytes
"""
