"""DuckDB reference queries for the ``plans.features`` results that do not depend on random folds."""

from shelflens.plans.inputs_sql import PRODUCTS_CTE

BRAND_TARGET_ENCODING = f"""
WITH {PRODUCTS_CTE},
brands AS (
    SELECT brand, count(*) FILTER (split = 'train') AS n_train, avg(rating) FILTER (split = 'train') AS own_mean,
           var_pop(rating) FILTER (split = 'train') AS own_variance,
           (SELECT avg(rating) FROM products WHERE split = 'train') AS overall_mean,
           (SELECT var_pop(rating) FROM products WHERE split = 'train') AS overall_variance
    FROM products GROUP BY brand)
SELECT brand, n_train, coalesce(weight * own_mean + (1 - weight) * overall_mean, overall_mean) AS brand_code
FROM (SELECT *, n_train * overall_variance / nullif(n_train * overall_variance + own_variance, 0) AS weight
      FROM brands)"""

BRAND_IDS = f"""
WITH {PRODUCTS_CTE},
numbering AS (SELECT brand, row_number() OVER (ORDER BY brand) AS brand_id
              FROM products WHERE split = 'train' GROUP BY brand)
SELECT nm_id, split, brand, coalesce(brand_id, 0) AS brand_id FROM products LEFT JOIN numbering USING (brand)"""
