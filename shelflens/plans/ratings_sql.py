"""DuckDB SQL equivalents of the queries in ``plans.ratings`` that use the saved rating MLP."""

from shelflens.plans.inputs_sql import PRODUCTS_CTE, SCORED_PRODUCTS_CTE

PREDICTED_RATINGS = f"WITH {PRODUCTS_CTE}, {SCORED_PRODUCTS_CTE} SELECT nm_id, rating, pred_rating FROM scored"

REGRESSION_METRICS = f"""
WITH {PRODUCTS_CTE}, {SCORED_PRODUCTS_CTE},
errors AS (
    SELECT 'rating_mlp' AS model, split, pred_rating - rating AS miss FROM scored
    UNION ALL SELECT 'mean', split, (SELECT avg(rating) FROM products WHERE split = 'train') - rating FROM products)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY rmse, model)::INT AS place
FROM (SELECT model, split, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
      FROM errors WHERE miss IS NOT NULL GROUP BY ALL)"""
