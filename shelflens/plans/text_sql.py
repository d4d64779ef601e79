"""DuckDB SQL equivalents of the queries in ``plans.text`` that do not need a tokenizer file."""

from shelflens.plans.inputs_sql import CLEAN_REVIEWS_CTE, TERM_COUNTS_CTE

_WORD_VOCABULARY_CTE = """
pieces AS (
    SELECT review_id, split, mark, unnest(string_split(text_norm, ' ')) AS token,
           generate_subscripts(string_split(text_norm, ' '), 1) AS place
    FROM clean),
vocabulary(token, token_id, n_occurrences) AS (
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 1)::INT AS token_id, count(*)
    FROM pieces WHERE split = 'train' GROUP BY token QUALIFY token_id < 30000
    UNION ALL VALUES ('<pad>', 0, 0), ('<unk>', 1, 0))"""

_TERM_VOCABULARY_CTE = """
vocabulary AS (
    SELECT term, count(*) AS n_docs, sum(n)::BIGINT AS n_occurrences,
           ln((1 + (SELECT count(*) FROM clean WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM term_counts WHERE split = 'train' GROUP BY term HAVING count(*) >= 3
    ORDER BY n_occurrences DESC, term LIMIT 30000)"""

NORMALIZED_TEXTS = (
    f"WITH {CLEAN_REVIEWS_CTE} SELECT review_id, text_norm, n_words FROM normalized"
)

TOKEN_LISTS = f"""
WITH {CLEAN_REVIEWS_CTE}, {TERM_COUNTS_CTE}
SELECT review_id, string_split(text_norm, ' ') AS space_tokens,
       regexp_extract_all(text_norm, '[а-яa-z]+') AS letter_tokens,
       words AS word_tokens, pairs AS bigrams,
       [word FOR word IN words IF regexp_full_match(word, '[а-я]{{3,}}')
           AND NOT list_contains(stops, word)] AS topic_tokens
FROM (SELECT *, (SELECT coalesce(list(term), []) FROM lexicon WHERE kind = 'stop' AND list_name = 'topics') AS stops
      FROM clean)
JOIN paired USING (review_id)"""

LEMMA_LISTS = f"""
WITH {CLEAN_REVIEWS_CTE},
words AS (
    SELECT review_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(text_norm, '[а-яa-z]+') AS found FROM clean))
SELECT review_id, coalesce(list(coalesce(lemma, word) ORDER BY place) FILTER (word IS NOT NULL), []) AS lemma_list,
       count(word)::INT AS n_tokens, (count(word) - count(lemma))::INT AS n_unknown
FROM clean LEFT JOIN words USING (review_id) LEFT JOIN lemmas USING (word) GROUP BY review_id"""

WORD_VOCABULARY = (
    f"WITH {CLEAN_REVIEWS_CTE}, {_WORD_VOCABULARY_CTE} SELECT * FROM vocabulary"
)

WORD_SEQUENCES = f"""
WITH {CLEAN_REVIEWS_CTE}, {_WORD_VOCABULARY_CTE}
SELECT review_id, split, mark - 1 AS label, list_resize(list(coalesce(token_id, 1) ORDER BY place), 64, 0) AS token_ids
FROM pieces LEFT JOIN vocabulary USING (token) GROUP BY review_id, split, mark"""

TFIDF_VOCABULARY = f"WITH {CLEAN_REVIEWS_CTE}, {TERM_COUNTS_CTE}, {_TERM_VOCABULARY_CTE} SELECT * FROM vocabulary"

TFIDF_VECTORS = f"""
WITH {CLEAN_REVIEWS_CTE}, {TERM_COUNTS_CTE}, {_TERM_VOCABULARY_CTE},
weights AS (
    SELECT review_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY review_id)) AS weight
    FROM term_counts JOIN vocabulary USING (term))
SELECT review_id, split, coalesce(term, '') AS term, coalesce(weight, 0) AS weight
FROM clean LEFT JOIN weights USING (review_id)"""
