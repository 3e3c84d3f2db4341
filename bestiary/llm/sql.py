"""Brute-force DuckDB reference implementations of the corpus queries with the same names."""

_WORD = r"'[^\x20\x09-\x0D]+'"

# One row per word in ``texts``, with its position and the next two words.
_WINDOWS = """
    SELECT doc_id, place, word, lead(word) OVER later AS second, lead(word, 2) OVER later AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, second, third) AS shingle
    FROM ({_WINDOWS}) WHERE third IS NOT NULL OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = documents.doc_id) AS n_links
FROM documents
"""

HAMMING_NEIGHBORS = """
WITH signs AS (
    SELECT vec_id,
           array_to_string([if(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], '') AS bits
    FROM embeddings WHERE len(embedding) > 0
), codes AS (
    SELECT DISTINCT vec_id, rpad(bits, ((length(bits) + 7) // 8 * 8)::INTEGER, '0')::BIT AS code
    FROM signs
), distances AS (
    SELECT asked.vec_id AS query_id, item.vec_id AS neighbor_id,
           bit_count(xor(asked.code, item.code)) AS distance
    FROM codes asked JOIN codes item ON length(asked.code) = length(item.code)
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), twins AS (
    SELECT doc_id, place FROM ({_WINDOWS}) WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
           AND 2 * len(regexp_extract_all(text, '\p{{Lu}}{{2,}}')) <= n_words
           AND 2 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""
