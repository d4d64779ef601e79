"""DuckDB SQL equivalent of the topic model input query in ``plans.topics``."""

from shelflens.plans.inputs_sql import CLEAN_REVIEWS_CTE

TOPIC_TERM_COUNTS = f"""
WITH {CLEAN_REVIEWS_CTE},
negative AS (SELECT *, count(*) OVER (PARTITION BY category) AS n_reviews FROM clean WHERE mark <= 2)
SELECT review_id, category, word, count(*)::INT AS n, count(*) OVER (PARTITION BY category, word) AS n_docs
FROM (SELECT review_id, category, n_reviews, unnest(regexp_extract_all(text_norm, '[а-яa-z0-9]+')) AS word
      FROM negative)
WHERE regexp_full_match(word, '[а-я]{{3,}}')
  AND word NOT IN (SELECT term FROM lexicon WHERE kind = 'stop' AND list_name = 'topics')
GROUP BY review_id, category, n_reviews, word QUALIFY n_docs BETWEEN 5 AND n_reviews / 2"""
