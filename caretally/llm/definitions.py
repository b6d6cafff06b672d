"""Reference DuckDB queries that tests compare corpus job output against. Not designed to scale."""

_LOWERCASED_CTE = """
folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)"""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded
)"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_LOWERCASED_CTE}
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW same_text AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_LOWERCASED_CTE}, {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', head, tail) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS head, unnest(words[2:]) AS tail
        FROM split
    )
    WHERE tail IS NOT NULL OR n_words = 1
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM folded
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

# Covers every document likelihood column except the lattice score. A space is the end-of-document
# token. The folds table marks the held-out documents, because DuckDB has no CRC-32 function.
WORD_COUNT_SCORES = f"""
WITH {_LOWERCASED_CTE}, {_WORDS_CTE},
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM split JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
