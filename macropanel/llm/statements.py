"""DuckDB reference SQL for the exact corpus queries, without hashing or pruning optimisations."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LINE_KEY_SQL = _ASCII_LOWER_SQL.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_LOWER_TEXT_SQL = _ASCII_LOWER_SQL.format("coalesce(text, '')")
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LINE_DEDUP_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, {_LINE_KEY_SQL} AS line_key
    FROM (SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item, width, unnest([
        array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items WHERE width > 0
), ahead AS (
    SELECT row_id, place,
           list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), phrases AS (
    SELECT row_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM ahead)
), found AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM (SELECT row_id, item, unnest(range(place, place + width)) AS hit FROM phrases NATURAL JOIN windows)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id)
"""
