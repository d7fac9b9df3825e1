"""DuckDB reference queries for the corpus jobs, computed on raw strings without sketches."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_ARGS_SQL = f"'{ascii_uppercase}', '{ascii_lowercase}'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_ARGS_SQL}), {_WORD_PATTERN_SQL}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)),
        lambda i: array_to_string(words[i + 1:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

WORDS_IN_REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start, unnest(list_transform(
        range(len(words) - 49), lambda i: array_to_string(words[i + 1:i + 50], ' '))) AS passage
    FROM split),
later AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 50)) AS word FROM later)
SELECT doc_id, count(DISTINCT word) AS n_removed_words
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

LONG_LINE_FIRST_OCCURRENCES_SQL = r"""
WITH split AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS padded FROM documents),
lines AS (SELECT doc_id, trim(padded, e' \t\f\r' || chr(11)) AS line FROM split)
SELECT min(doc_id) AS doc_id, line FROM lines WHERE length(line) >= 20 GROUP BY line"""

SHORT_BOILERPLATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS padded FROM documents),
lines AS (SELECT doc_id, trim(padded, e' \t\f\r' || chr(11)) AS line FROM split)
SELECT min(doc_id) AS doc_id, line FROM lines
WHERE length(line) < 20 AND regexp_matches(line, '[\pL\pN]')
GROUP BY line HAVING length(line) * count(DISTINCT doc_id)
                     >= 20 * (SELECT greatest(2, count(text) / 1000) FROM documents)"""

QUALITY_COUNTS_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN_SQL}) AS words,
           list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN_SQL})) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start, unnest(list_transform(
        range(len(words) - 2), lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS three
    FROM split),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM repeated),
repeats AS (SELECT doc_id, count(DISTINCT word) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

SECRET_COUNTS_SQL = r"""
WITH found AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '(?i)(password|passwd|secret|token|api_?key)'
               || '["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2) AS assigned,
           regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS access_ids,
           regexp_extract_all(whole, '[0-9a-f]+') AS hex_runs
    FROM documents)
SELECT doc_id, len(list_filter(assigned, lambda v: length(v) >= 6)) AS n_assign,
       len(list_filter(access_ids, lambda v: length(v) >= 20)) AS n_access,
       len(list_filter(hex_runs, lambda v: length(v) >= 24)) AS n_hex
FROM found"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id <> first_id AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to, nullif(url, '') AS url
FROM payloads"""

# Bitwise CRC-32 of a word's UTF-8 bytes, least significant bit first, using the reflected polynomial.
_WORD_CRC_SQL = """
xor(list_reduce(
    list_transform(range(8 * strlen(word)),
                   lambda i: get_bit(encode(word)::BITSTRING, xor(i, 7)::INT)::BIGINT),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295), 4294967295)"""

SAMPLE_BY_WORD_WEIGHTS_SQL = rf"""
WITH texts AS (
    SELECT true AS is_raw, doc_id, text FROM documents
    UNION ALL SELECT false, NULL, text FROM benchmark),
words AS MATERIALIZED (
    SELECT is_raw, doc_id, unnest(regexp_extract_all(
        translate(text, {_LOWERCASE_ARGS_SQL}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
buckets AS (SELECT word, {_WORD_CRC_SQL} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
features AS MATERIALIZED (SELECT is_raw, doc_id, bucket FROM words JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count_if(is_raw)::DOUBLE AS s, count_if(NOT is_raw)::DOUBLE AS t
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)"""
