"""DuckDB reference queries for ``plans.complaints``."""

from shelflens.domain import ASPECTS
from shelflens.plans.catalog_sql import COLLECTED_CATALOG_CTE
from shelflens.plans.feedback_sql import build_matched_lines_cte
from shelflens.plans.inputs_sql import (
    CLEAN_REVIEWS_CTE,
    ASPECT_MENTIONS_CTE,
    PRODUCTS_CTE,
    SCORED_PRODUCTS_CTE,
    build_clean_products_cte,
    clean_reviews,
)

_ASPECT_FLAG_EXPRS = ", ".join(
    f"count(*) FILTER (aspect = '{aspect}') > 0 AS aspect_{aspect}"
    for aspect in ASPECTS
)
_ASPECT_FLAGS_CTE = f"""
flags AS (SELECT review_id, {_ASPECT_FLAG_EXPRS} FROM reviews LEFT JOIN mentions USING (review_id) GROUP BY review_id)"""
_ASPECT_SHARE_EXPRS = ", ".join(
    f"avg(aspect_{aspect}::INT) AS share_{aspect}" for aspect in ASPECTS
)

# Rank the complaint aspects of each reviewed product.
_COMPLAINTS_CTE = """
base AS (SELECT * FROM clean QUALIFY mark <= 2 OR min(mark) OVER (PARTITION BY nm_id) > 2),
reasons AS (
    SELECT nm_id, n_clean, n_negative, n_base, coalesce(aspect, '—') AS aspect, coalesce(n_mentions, 0) AS n_mentions,
           row_number() OVER (PARTITION BY nm_id ORDER BY n_mentions DESC, precedence)::INT AS reason_rank
    FROM (SELECT nm_id, count(*) AS n_clean, count(*) FILTER (mark <= 2) AS n_negative FROM clean GROUP BY ALL)
    JOIN (SELECT nm_id, count(*) AS n_base FROM base GROUP BY ALL) USING (nm_id)
    LEFT JOIN (SELECT nm_id, aspect, precedence, count(*) AS n_mentions
               FROM base JOIN mentions USING (review_id) JOIN aspects USING (aspect) GROUP BY ALL) USING (nm_id))"""

_RISK_RANKING_CTE = """
riskiest AS (
    SELECT row_number() OVER (ORDER BY scored.pred_rating, nm_id)::INT AS risk_rank, nm_id, category, brand, n_reviews,
           rating, round(scored.pred_rating, 3) AS pred_rating, aspect AS complaint, n_clean, n_negative
    FROM scored JOIN reasons USING (nm_id) WHERE reason_rank = 1 QUALIFY risk_rank <= 10)"""

RISK_REPORT = f"""
WITH {PRODUCTS_CTE}, {SCORED_PRODUCTS_CTE}, {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_COMPLAINTS_CTE}, {_RISK_RANKING_CTE}
SELECT * EXCLUDE (n_clean, n_negative) FROM riskiest"""

RISK_REPORT_FROM_RAW = f"""
WITH {COLLECTED_CATALOG_CTE}, {build_matched_lines_cte("collected")}, {build_clean_products_cte("collected")}, {SCORED_PRODUCTS_CTE},
{clean_reviews("(SELECT line_id AS review_id, * FROM valid)")}, {ASPECT_MENTIONS_CTE}, {_COMPLAINTS_CTE}, {_RISK_RANKING_CTE}
SELECT * FROM riskiest"""

FIX_PRIORITIES = f"""
WITH {PRODUCTS_CTE}, {SCORED_PRODUCTS_CTE}, {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_COMPLAINTS_CTE}
SELECT dense_rank() OVER (ORDER BY pred_rating, nm_id) AS risk_rank, nm_id, pred_rating, n_base, reason_rank, aspect,
       n_mentions
FROM scored JOIN reasons USING (nm_id) WHERE pred_rating < 4.5"""

ASPECT_FLAGS = f"WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_ASPECT_FLAGS_CTE} SELECT * FROM flags"

MAIN_COMPLAINTS = f"""
WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_COMPLAINTS_CTE}
SELECT nm_id, n_clean, n_negative, aspect AS complaint, n_mentions FROM reasons WHERE reason_rank = 1"""

ASPECT_SHARES_BY_MARK = f"""
WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_ASPECT_FLAGS_CTE}
SELECT mark, count(*) AS n, {_ASPECT_SHARE_EXPRS}, avg((review_id IN (SELECT review_id FROM mentions))::INT) AS share_any
FROM clean JOIN flags USING (review_id) GROUP BY mark"""

NEGATIVE_ASPECTS_BY_CATEGORY = f"""
WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}, {_ASPECT_FLAGS_CTE},
leaders AS (
    SELECT category, aspect FROM clean JOIN mentions USING (review_id) JOIN aspects USING (aspect) WHERE mark <= 2
    GROUP BY category, aspect, precedence
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, precedence) = 1)
SELECT category, count(*) AS n_negative, {_ASPECT_SHARE_EXPRS}, coalesce(aspect, '—') AS leading_aspect
FROM clean JOIN flags USING (review_id) LEFT JOIN leaders USING (category) WHERE mark <= 2 GROUP BY category, aspect"""

ASPECT_EXAMPLES = f"""
WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}
SELECT aspect, row_number() OVER (PARTITION BY aspect ORDER BY review_id)::INT AS example_no, review_id, category,
       mark, text
FROM clean JOIN mentions USING (review_id) WHERE mark <= 2 QUALIFY example_no <= 2"""

NEGATIVE_REVIEWS_BY_ASPECT = f"""
WITH {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}
SELECT review_id, aspect, (SELECT min(term) FROM lexicon WHERE kind = 'title' AND list_name = aspect) AS aspect_title,
       nm_id, category, (SELECT min(term) FROM lexicon WHERE kind = 'title' AND list_name = category) AS category_title,
       mark, text
FROM clean JOIN mentions USING (review_id) WHERE mark <= 2"""
