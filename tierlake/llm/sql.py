"""DuckDB versions of the corpus queries expressible in SQL, used by tests to verify the results."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_zip(words, words[2:], words[3:], true)) AS three
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS r(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - 1 AS again,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS size
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
), repeated_lines AS (
    SELECT doc_id, sum(again) AS lines, sum(again * size) AS line_chars
    FROM lines WHERE size > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines, 0)::bigint AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(line_chars, 0) <= word_chars
        AND 4 * greatest(n_symbols, len(regexp_extract_all(body, '!'))) <= n_words
        AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
        AND 2 * length(regexp_replace(body, '\PL', '', 'g')) >= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id,
            unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:])[:greatest(len(w) - 4, 1)]) AS shingle
        FROM texts)
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM shingles a JOIN shingles b ON a.shingle::varchar = b.shingle::varchar
    WHERE a.doc_id <> b.doc_id
    GROUP BY here, there, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), classes(doc_id, class_id) USING KEY (doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION ALL
    SELECT there, min(changed.class_id)
    FROM classes changed JOIN links ON here = changed.doc_id
    JOIN recurring.classes known ON known.doc_id = there
    WHERE changed.class_id < known.class_id GROUP BY there
)
SELECT doc_id, class_id, count(there) AS n_links
FROM classes LEFT JOIN links ON here = doc_id GROUP BY doc_id, class_id
"""
