"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"
)

# Requires a held_out (doc_id) table, because DuckDB has no CRC-32 function to compute the fold.
WHOLE_WORD_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token FROM lowered
), counts AS (
    SELECT token, count(*) AS n FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_all, count(*) AS n_distinct FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, n_all AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (n_all + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n_all
"""

EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings c ON q.vec_id != c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score, c.vec_id) <= 10
"""
