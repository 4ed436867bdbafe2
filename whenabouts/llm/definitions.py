"""DuckDB reference SQL for the exact queries over ``documents`` and ``benchmark``. Assumes ``doc_id`` is unique.

Each query enumerates every window or shingle, so it defines the expected result but only suits small tables.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_UNICODE_WORD = r"'[^\pZ\x09-\x0D\x85]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(width: int) -> str:
    """Build SQL that explodes ``worded`` into one row per ``word``.

    Each row has the position ``i``, ``n_words``, and ``run``, the n-gram of up to ``width`` words starting there.
    """
    window_spec = f"PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    explode_sql = "SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS i"
    return f"SELECT *, string_agg(word, ' ') OVER ({window_spec}) AS run FROM ({explode_sql} FROM worded)"


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run AS shingle FROM ({_ngrams_sql(3)}) WHERE i = 1 OR i + 2 <= n_words)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id, size
"""

SIMILAR_PAIRS_SQL = f"""
WITH
worded AS (
    SELECT min(doc_id) AS doc_id, regexp_extract_all(lower(text), {_UNICODE_WORD}) AS words
    FROM documents GROUP BY text),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run AS shingle FROM ({_ngrams_sql(5)}) WHERE i + 4 <= n_words))
SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

REPEATED_BYTES_SQL = """
WITH
places AS (SELECT doc_id, encode(text) AS utf8, unnest(range(1, strlen(text) + 1)) AS i FROM documents),
judged AS (
    SELECT doc_id, i, byte, octet_length(run) = 50 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM (SELECT doc_id, i, hex(utf8[i:i]) AS byte, utf8[i:i + 49] AS run FROM places)),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS gone FROM judged),
edged AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS opens FROM marked)
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""

REPEATED_WORDS_SQL = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents),
judged AS (
    SELECT *, i + 19 <= n_words AND rank() OVER (PARTITION BY run ORDER BY doc_id, i) > 1 AS repeats
    FROM ({_ngrams_sql(20)})),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(i) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0),
item_runs AS (
    SELECT DISTINCT item, array_to_string(words[i:i + width - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS i FROM items)),
tried AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM ({_ngrams_sql(10)})),
runs AS (
    SELECT doc_id, i, width, array_to_string(string_split(run, ' ')[:width], ' ') AS run
    FROM tried WHERE i + width - 1 <= n_words),
hits AS (SELECT doc_id, item, unnest(range(i, i + width)) AS hit FROM runs JOIN item_runs USING (run))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

QUALITY_VERDICTS_SQL = rf"""
WITH
worded AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words,
           list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines,
           len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols
    FROM documents),
runs AS (SELECT * FROM ({_ngrams_sql(8)}) WHERE i + 7 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS place FROM runs) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless
    FROM worded LEFT JOIN repeats USING (doc_id))
SELECT * EXCLUDE (n_lines, n_letterless), n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_dup_lines <= 30 * n_lines AND 100 * n_letterless <= 20 * n_words AS kept
FROM measured
"""
