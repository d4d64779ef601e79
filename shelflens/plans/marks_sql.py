"""DuckDB SQL equivalents of the queries in ``plans.marks`` that use the saved TF-IDF model."""

from shelflens.plans.inputs_sql import (
    CLEAN_REVIEWS_CTE,
    SCORED_REVIEWS_CTE,
    TERM_COUNTS_CTE,
)

_SCORED_REVIEWS_WITH_CLAUSE = (
    f"WITH {CLEAN_REVIEWS_CTE}, {TERM_COUNTS_CTE}, {SCORED_REVIEWS_CTE}"
)

LINEAR_PREDICTIONS = f"{_SCORED_REVIEWS_WITH_CLAUSE} SELECT review_id, mark, pred_mark, top_score FROM predicted"

CONFUSION_MATRIX = f"""{_SCORED_REVIEWS_WITH_CLAUSE}
SELECT mark, pred_mark, count(review_id) AS n,
       count(review_id) / nullif(sum(count(review_id)) OVER (PARTITION BY mark), 0) AS share
FROM (SELECT (cell // 5 + 1)::INT AS mark, (cell % 5 + 1)::INT AS pred_mark FROM range(25) cells(cell))
LEFT JOIN tested USING (mark, pred_mark) GROUP BY mark, pred_mark"""

CLASSIFICATION_REPORT = f"""{_SCORED_REVIEWS_WITH_CLAUSE}
SELECT label::VARCHAR AS label, "precision", recall, f1, support FROM class_scores
UNION ALL SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM class_scores HAVING count(*) > 0
UNION ALL SELECT 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
                 weighted_avg(f1, support),
                 sum(support)::BIGINT FROM class_scores HAVING count(*) > 0
UNION ALL SELECT 'accuracy', correct, correct, correct, n
FROM (SELECT avg((mark = pred_mark)::INT) AS correct, count(*) AS n FROM tested) WHERE n > 0"""
