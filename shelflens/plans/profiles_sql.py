"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.profiles``."""

from shelflens.plans.inputs_sql import (
    CLEAN_REVIEWS_CTE,
    ASPECT_MENTIONS_CTE,
    PRODUCTS_CTE,
)

SUMMARY_STATS = f"""
WITH {PRODUCTS_CTE}, {CLEAN_REVIEWS_CTE}, {ASPECT_MENTIONS_CTE}
SELECT (SELECT count(*) FROM products) AS n_products, (SELECT avg(rating) FROM products) AS rating_mean,
       (SELECT 100 * avg((rating < 4.5)::INT) FROM products) AS pct_low_rated,
       count(*) AS n_clean_reviews, count(*) FILTER (mark <= 2) AS n_negative,
       100 * avg((review_id IN (SELECT review_id FROM mentions))::INT) FILTER (mark <= 2) AS pct_negative_explained,
       floor(median(n_words) FILTER (mark <= 2))::INT AS median_words_negative,
       floor(median(n_words) FILTER (mark = 5))::INT AS median_words_five
FROM clean"""

PRICE_MEDIANS = f"""
WITH {PRODUCTS_CTE}
SELECT category, count(*) AS n_products, median(price) AS median_price FROM products GROUP BY ALL"""

RATING_BOX_STATS = f"""
WITH {PRODUCTS_CTE},
quartiles AS (
    SELECT category, count(*) AS n, quantile_cont(rating, 0.25) AS q1, median(rating) AS median,
           quantile_cont(rating, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM products GROUP BY category)
SELECT category, n, q1, median, q3, least(min(rating) FILTER (rating BETWEEN low AND high), q1) AS whisker_low,
       greatest(max(rating) FILTER (rating BETWEEN low AND high), q3) AS whisker_high,
       count(*) FILTER (rating < low) AS n_low, count(*) FILTER (rating > high) AS n_high
FROM products JOIN quartiles USING (category) GROUP BY category, n, q1, median, q3"""

CATALOG_HISTOGRAMS = f"""
WITH {PRODUCTS_CTE},
steps AS (SELECT unnest(range(40))::INT AS bin),
bins AS (
    SELECT 'rating' AS measure, '' AS category, bin, 1 + bin * 0.1::DOUBLE AS low, 1 + (bin + 1) * 0.1::DOUBLE AS high,
           bin = 39 AS is_last FROM steps
    UNION ALL SELECT 'log_reviews', '', bin, 13 * bin / 40, 13 * (bin + 1) / 40, bin = 39 FROM steps
    UNION ALL SELECT 'price', category, bin, 50 * pow(200, bin / 39), 50 * pow(200, (bin + 1) / 39), bin = 38
    FROM (SELECT category, unnest(range(39))::INT AS bin FROM (SELECT DISTINCT category FROM products))),
observed AS (
    SELECT unnest(['rating', 'log_reviews', 'price']) AS measure, unnest(['', '', category]) AS category,
           unnest([rating, ln(1 + n_reviews), price]) AS value
    FROM products)
SELECT measure, category, bin, low, high,
       count(*) FILTER (value >= low AND (value < high OR is_last AND value = high)) AS n
FROM bins LEFT JOIN observed USING (measure, category) GROUP BY measure, category, bin, low, high"""

_CORRELATION_COLUMNS = [
    "rating",
    "price",
    "n_reviews",
    "n_photos",
    "n_colors",
    "title_len",
]

CORRELATIONS = f"""
WITH {PRODUCTS_CTE},
observed AS (
    SELECT nm_id, unnest({_CORRELATION_COLUMNS}) AS feature,
           unnest([rating, price, n_reviews, n_photos, n_colors, title_len]) AS value
    FROM products)
SELECT feature_a, feature_b, r
FROM (SELECT feature_a, unnest({_CORRELATION_COLUMNS}) AS feature_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS feature_a))
LEFT JOIN (SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
           FROM observed a JOIN observed b USING (nm_id) GROUP BY a.feature, b.feature
           HAVING count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1) USING (feature_a, feature_b)"""

REVIEW_COVERAGE = f"""
WITH {PRODUCTS_CTE}, {CLEAN_REVIEWS_CTE}
SELECT products.category, count(DISTINCT nm_id) AS n_products,
       count(DISTINCT nm_id) FILTER (review_id IS NOT NULL) AS n_reviewed,
       count(DISTINCT nm_id) FILTER (mark <= 2) AS n_with_negative, n_reviewed / n_products AS share_reviewed
FROM products LEFT JOIN clean USING (nm_id) GROUP BY products.category"""

CLEANING_LOSSES = f"""
WITH {CLEAN_REVIEWS_CTE},
outcomes AS (
    SELECT 'catalog' AS dataset,
           CASE WHEN seq > min(seq) OVER (PARTITION BY nm_id) THEN 'repeated'
                WHEN coalesce(price, 0) <= 0 THEN 'no_price' WHEN rating <= 0 THEN 'no_rating'
                WHEN n_reviews <= 0 THEN 'no_reviews' ELSE 'kept' END AS outcome
    FROM listings
    UNION ALL
    SELECT 'reviews', CASE WHEN review_id > min(review_id) OVER (PARTITION BY nm_id, text, mark) THEN 'repeated'
                           WHEN text_norm = '' THEN 'no_text' ELSE 'kept' END
    FROM normalized)
SELECT dataset, outcome, count(*) AS n FROM outcomes GROUP BY ALL"""

MARK_DISTRIBUTION = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT mark, n, n / sum(n) OVER () AS share, n_train, n_val, n_test,
       n_train / nullif(sum(n_train) OVER (), 0) AS train_share
FROM (SELECT mark, count(*) AS n, count(*) FILTER (split = 'train') AS n_train,
             count(*) FILTER (split = 'val') AS n_val,
             count(*) FILTER (split = 'test') AS n_test
      FROM clean GROUP BY mark)"""

REVIEW_LENGTH_HISTOGRAM = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT bin, 2 * bin AS low, 2 * bin + 2 AS high, count(review_id) AS n
FROM (SELECT unnest(range(49))::INT AS bin) LEFT JOIN clean ON bin = if(n_words = 98, 48, n_words // 2) GROUP BY bin"""

# The epsilon prevents floating-point error from flooring a whole-number quantile to the integer below.
REVIEW_LENGTH_QUANTILES = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT segment, count(n_words) AS n, floor(quantile_cont(n_words, 0.5) + 1e-6)::INT AS p50,
       floor(quantile_cont(n_words, 0.95) + 1e-6)::INT AS p95, floor(quantile_cont(n_words, 0.99) + 1e-6)::INT AS p99,
       count(*) FILTER (n_words > 64) AS n_over_limit
FROM (VALUES ('all', 1, 5), ('negative', 1, 2), ('five', 5, 5)) segments(segment, lowest, highest)
LEFT JOIN clean ON mark BETWEEN lowest AND highest GROUP BY segment"""

TOP_WORDS = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT mark, row_number() OVER (PARTITION BY mark ORDER BY count(*) DESC, word)::INT AS word_rank, word, count(*) AS n
FROM (SELECT mark, trim(unnest(string_split(text_norm, ' ')), '.,!?:;()%+-/') AS word FROM clean)
WHERE length(word) >= 3 AND NOT regexp_full_match(word, '[0-9]+')
  AND word NOT IN (SELECT term FROM lexicon WHERE kind = 'stop' AND list_name = 'general')
GROUP BY mark, word QUALIFY word_rank <= 15"""
