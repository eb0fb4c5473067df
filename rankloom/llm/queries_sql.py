"""Brute-force DuckDB SQL references for what the jobs in `queries` compute or approximate."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY i <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

BASE_QUALITY = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
twice AS (
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (SELECT doc_id, count(DISTINCT i + j) AS n FROM twice, range(3) r(j) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(whole) - length(regexp_replace(whole, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)"""

EXACT_NEIGHBOURS = """
SELECT q.vec_id AS query_id, v.vec_id,
    list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, v.vec_id) <= 10"""
