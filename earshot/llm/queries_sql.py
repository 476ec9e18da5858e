"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
)"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE
split AS MATERIALIZED (SELECT doc_id, {_WORDS_EXPR} AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT doc_id, concat_ws(' ', a, b, c, d) AS shingle
    FROM (SELECT doc_id, unnest(w) a, unnest(w[2:]) b, unnest(w[3:]) c, unnest(w[4:]) d FROM split)
    WHERE d IS NOT NULL
    UNION
    SELECT doc_id, array_to_string(w, ' ') FROM split WHERE len(w) BETWEEN 1 AND 3
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 10 * (i // 8) + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
        ]
        FOR i IN range(32)
    ], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
