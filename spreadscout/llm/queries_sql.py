"""DuckDB reference SQL for the corpus queries. Each returns the leading columns of its query."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM items WHERE n > 0
), grams AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(first, first + n)))) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM grams JOIN windows USING (gram) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles FROM docs
), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reach.doc_id, links.target FROM reach JOIN links ON reach.target = links.source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""

QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), grams AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS gram
    FROM docs
), repeats AS (
    SELECT doc_id, list_unique(flatten(list(range(first, first + 8)))) AS n
    FROM (FROM grams QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
