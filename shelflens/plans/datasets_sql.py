"""DuckDB reference queries for the ``plans.datasets`` results that do not depend on random sampling."""

from shelflens.plans.inputs_sql import CLEAN_REVIEWS_CTE

SNAPSHOT_STATS = """
SELECT 'catalog' AS section, 'n_products' AS measure, '' AS item, count(*) AS n, NULL::DOUBLE AS amount
FROM listings HAVING count(*) > 0
UNION ALL SELECT 'catalog', 'by_category', category, count(*), NULL FROM listings GROUP BY category
UNION ALL SELECT 'catalog', 'rating_mean', '', NULL, round(avg(rating) FILTER (rating > 0), 3)
FROM listings HAVING count(*) > 0
UNION ALL SELECT 'catalog', 'price_median', '', NULL, round(median(price), 2) FROM listings HAVING count(*) > 0
UNION ALL SELECT 'reviews', 'n_reviews', '', count(*), NULL FROM reviews HAVING count(*) > 0
UNION ALL SELECT 'reviews', 'by_mark', mark::VARCHAR, count(*), NULL FROM reviews GROUP BY mark
UNION ALL SELECT 'reviews', 'by_category', category, count(*), NULL FROM reviews GROUP BY category"""

CLASS_WEIGHTS = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT mark, count(*) AS n_train, round(sum(count(*)) OVER () / (5 * count(*)), 4) AS weight
FROM clean WHERE split = 'train' GROUP BY mark"""
