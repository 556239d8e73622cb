"""Reference DuckDB SQL for the expected results of some corpus queries. Used only by tests."""

# Count every window across all documents. Text is hex-encoded so it can be sliced at any byte.
# Every 51-word n-gram is counted in the same way.
REPEATED_BYTES_SQL = r"""
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, coalesce(strlen(text), 0) AS n_bytes
    FROM documents
), stretches AS (
    SELECT doc_id, base, digits[2 * base + 1 : 2 * (base + 799)] AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 399, 400)) AS base FROM texts)
), windows AS (
    SELECT
        doc_id, base + shift AS start, md5_number(digits[2 * shift + 1 : 2 * shift + 800]) AS name
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 399)) AS shift FROM stretches)
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY name) > 1
), gaps AS (
    SELECT *, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS covered_to
    FROM (SELECT * FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY covered_to IS NULL OR start > covered_to
), kept AS (
    SELECT
        doc_id,
        n_bytes,
        count(*) FILTER (start < n_bytes) AS n_spans,
        unhex(
            string_agg(digits[2 * coalesce(covered_to, 0) + 1 : 2 * start], '' ORDER BY start)
        ) AS rest
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY doc_id, n_bytes
), placed AS (
    SELECT
        doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), runs AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING
    )) AS name
    FROM placed
    QUALIFY place + 50 <= n_words
), steps AS (
    SELECT doc_id, least(51, place - lag(place) OVER (PARTITION BY doc_id ORDER BY place)) AS n_new
    FROM (SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY name) > 1)
), passages AS (
    SELECT doc_id, CAST(sum(n_new) AS BIGINT) AS n_words FROM steps GROUP BY doc_id
)
SELECT
    doc_id,
    n_bytes,
    n_bytes - octet_length(rest) AS n_removed,
    n_spans,
    sha256(rest) AS kept_sha256,
    coalesce(n_words, 0) AS n_passage_words
FROM kept LEFT JOIN passages USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT
        doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

RULE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT
        doc_id,
        body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([w FOR w IN words IF NOT regexp_matches(w, '\p{L}')]) AS n_letterless,
        len([l FOR l IN lines IF regexp_matches(l, '^ *[-*•] ')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.{3}|…)[\x20\x09-\x0D]?$')]) AS n_ellipses
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT
        *,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (word_chars < 2 * n_words)::BIGINT
        + 8 * (word_chars > 15 * n_words)::BIGINT
        + 16 * (100 * n_symbols > 25 * n_words)::BIGINT
        + 32 * (100 * n_letterless > 40 * n_words)::BIGINT
        + 64 * (2 * n_capitals > word_chars)::BIGINT
        + 128 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 256 * (100 * n_bullets > 90 * n_lines)::BIGINT
        + 512 * (100 * n_ellipses > 30 * n_lines)::BIGINT
        + 1024 * (n_words < 50)::BIGINT
        + 2048 * (n_words > 100000)::BIGINT AS failed_bits
    FROM measured
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    failed_bits & 3 <> 0 AS base_failed,
    failed_bits & (1023 - 128) = 0 AS kept,
    failed_bits,
    'standard-1' AS policy
FROM judged
"""
