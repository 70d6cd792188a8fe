"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

# Enumerate every 200-byte window and keep only the bytes outside duplicated windows.
REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, encode(coalesce(text, '')) AS data,
        octet_length(data) AS n_bytes
    FROM documents
), starts AS (
    SELECT row_id, data, unnest(range(n_bytes - 199)) AS place FROM texts
), windows AS (
    SELECT row_id, place, data[place + 1 : place + 200] AS content FROM starts
), stops AS (
    SELECT row_id, place, false AS is_end FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
    UNION ALL
    SELECT row_id, n_bytes, true FROM texts
), gaps AS (
    SELECT row_id, place, lag(place + 200) OVER (PARTITION BY row_id ORDER BY place) AS resumed
    FROM stops
    QUALIFY is_end OR resumed IS NULL OR resumed < place
), remainders AS (
    SELECT row_id, count(*) - 1 AS n_spans,
        unhex(string_agg(hex(data[coalesce(resumed, 0) + 1 : place]), '' ORDER BY place)) AS kept
    FROM gaps JOIN texts USING (row_id)
    GROUP BY row_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM texts JOIN remainders USING (row_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

# Compare every benchmark n-gram at each document position that matches its first word.
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, size, words[place : place + size - 1] AS content
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
), places AS (
    SELECT row_id, place, words[place : place + 12] AS ahead
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT row_id, item, unnest(range(place, place + size)) AS hit
    FROM places JOIN windows ON ahead[1] = content[1] AND ahead[1 : size] = content
), found AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM texts LEFT JOIN hits USING (row_id)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts JOIN found USING (row_id)
"""
