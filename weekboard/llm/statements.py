"""Reference implementations of three reports, in plain DuckDB SQL over the input tables.

The queries favour clarity over scalability, and assume that ids are unique.
"""

ARCHIVED_PAGES_SQL = """
WITH digested AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n + 1:n + 5])::INT + 1] FOR n IN range(0, 160, 5)],
        ''
    ) AS payload_digest,
    if(page_id = max(page_id) OVER same, 'response', 'revisit') AS record_type,
    nullif(max(page_id) OVER same, page_id) AS refers_to
FROM digested
WINDOW same AS (PARTITION BY payload)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, row_number() OVER () AS number, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, doc_id, text FROM documents
),
pieces AS (
    SELECT is_item, id, number, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS cut
        FROM texts
    )
),
words AS (
    SELECT *, list(word) OVER onward AS ten, sum(length(piece)) OVER so_far AS ends_at
    FROM (SELECT *, regexp_replace(piece, '^[\x00-\x2F\x3A-\x60\x7B-\x7F]*', '') AS word FROM pieces)
    WINDOW
        so_far AS (PARTITION BY is_item, number ORDER BY place),
        onward AS (PARTITION BY is_item, number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
occurrences AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + len(i.ten))) AS place
    FROM words d JOIN words i ON d.word = i.word AND d.ten[:len(i.ten)] = i.ten
    WHERE NOT d.is_item AND i.is_item AND (i.place = 1 OR len(i.ten) = 10)
),
runs AS (
    SELECT id, count(*) AS size, min(ends_at - length(word)) AS starts_at, max(ends_at) AS ends_at
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run
        FROM words SEMI JOIN occurrences USING (id, place)
        WHERE NOT is_item
    )
    GROUP BY id, run
)
SELECT
    doc_id,
    (SELECT count(*) FROM words WHERE NOT is_item AND id = doc_id) AS n_words,
    (SELECT coalesce(sum(size), 0)::BIGINT FROM runs WHERE id = doc_id) AS n_hit,
    (SELECT count(DISTINCT item) FROM occurrences WHERE id = doc_id) AS n_items,
    (SELECT sha256(concat(string_agg(DISTINCT item, ',' ORDER BY item))) FROM occurrences WHERE id = doc_id)
        AS items_sha256,
    doc_id IN (SELECT id FROM runs) AS contaminated,
    (SELECT concat(string_agg(starts_at || ':' || ends_at, ',' ORDER BY ends_at)) FROM runs WHERE id = doc_id)
        AS spans
FROM documents
"""

JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id, unnest([words[n + 1:n + 5]::VARCHAR FOR n IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT *, regexp_extract_all(lower(concat(text)), '[^\x20\x09-\x0D]+') AS words FROM documents)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
