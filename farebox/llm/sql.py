"""DuckDB reference queries used to test the corpus query columns that SQL can express."""

# Lowercase each document (ASCII only) and split it into words.
_LOWERCASE_CTE = r"""
lowered AS (
    SELECT doc_id, source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded,
        regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

SOURCE_SIZES = f"""
WITH {_LOWERCASE_CTE}
SELECT doc_id, len(words) AS size,
    CAST(sum(len(words)) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM lowered
"""

EXACT_DUPLICATES = f"""
WITH {_LOWERCASE_CTE}
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM lowered WINDOW equal AS (PARTITION BY folded)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_LOWERCASE_CTE}, shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS first FROM lowered)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM lowered LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

SECRET_COUNTS = r"""
WITH found AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(
            whole,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(whole, '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len([run FOR run IN assigned IF length(run) >= 6]) AS n_assign,
    len([run FOR run IN access_keys IF length(run) >= 20]) AS n_access,
    len([run FOR run IN hex_runs IF length(run) >= 24]) AS n_hex
FROM found
"""

# The end-of-text token is a space, so it cannot collide with a word.
WORD_COUNT_SCORES = f"""
WITH {_LOWERCASE_CTE}, tokens AS (
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM lowered
), folds AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([
            [(ascii(digit) >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')
        ]),
        lambda crc, bit: xor(crc >> 1, if(xor(crc, bit) & 1 = 1, 3988292384, 0)),
        4294967295
    )) % 7 = 2 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen
    FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(sum(seen) AS BIGINT) AS train_tokens, count(*) AS different FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + different + 1))) AS base_score
FROM totals, tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY ALL
"""
