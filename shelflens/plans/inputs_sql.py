"""DuckDB CTEs shared by the other ``_sql`` modules. Each fragment holds one or more ``name AS (...)`` definitions."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\pZ"


def build_strip_sql(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def build_normalize_sql(text_expr: str) -> str:
    """Build the text normalisation SQL. DuckDB regexes lack backreferences, so punctuation is collapsed per character."""
    result = f"replace(lower(replace({text_expr}, 'İ', 'i ')), 'ё', 'е')"
    result = rf"regexp_replace({result}, '(https?://|www\.)[^{_WHITESPACE_CHARS}]+', ' ', 'g')"
    result = f"regexp_replace({result}, '[^а-яa-z0-9.,!?():;%+/-]+', ' ', 'g')"
    for char in ".,!?:;":
        result = f"regexp_replace({result}, '[{char}]{{2,}}', '{char}', 'g')"
    return f"trim({result}, ' ')"


def build_fixed_split_sql(key_col: str) -> str:
    last_digit = f"right({key_col}::VARCHAR, 1)"
    return f"CASE WHEN {last_digit} IN ('8', '9') THEN 'test' WHEN {last_digit} = '7' THEN 'val' ELSE 'train' END"


def build_clean_products_cte(catalog: str) -> str:
    return f"""
products AS (
    SELECT nm_id, name, coalesce(nullif({build_strip_sql("brand")}, ''), 'unknown') AS brand, category, price, rating,
           n_reviews, n_photos, n_colors, coalesce(length(name), 0)::INT AS title_len, {build_fixed_split_sql("nm_id")} AS split
    FROM (SELECT * FROM {catalog} QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY seq) = 1)
    WHERE price > 0 AND rating > 0 AND n_reviews > 0)"""


def clean_reviews(reviews: str) -> str:
    return f"""
normalized AS (
    SELECT *, len(regexp_extract_all(text_norm, '[^ ]+'))::INT AS n_words
    FROM (SELECT *, {build_normalize_sql("text")} AS text_norm FROM {reviews})),
clean AS (
    SELECT *, {build_fixed_split_sql("review_id")} AS split FROM normalized WHERE text_norm != ''
    QUALIFY row_number() OVER (PARTITION BY nm_id, text, mark ORDER BY review_id) = 1)"""


PRODUCTS_CTE = build_clean_products_cte("listings")
CLEAN_REVIEWS_CTE = clean_reviews("reviews")

# One row per review and mentioned aspect. Depends on CLEAN_REVIEWS_CTE.
ASPECT_MENTIONS_CTE = """
aspects(aspect, precedence) AS (VALUES ('defect', 1), ('size', 2), ('delivery', 3), ('quality', 4), ('price', 5)),
review_lemmas AS (
    SELECT review_id, coalesce(lemma, word) AS lemma
    FROM (SELECT review_id, unnest(regexp_extract_all(text_norm, '[а-яa-z]+')) AS word FROM normalized)
    LEFT JOIN lemmas USING (word)),
cues AS (
    SELECT aspect, kind, term, coalesce(lemma, term) AS lemma
    FROM lexicon JOIN aspects ON list_name = aspect LEFT JOIN lemmas ON term = word),
mentions AS (
    SELECT review_id, aspect FROM review_lemmas JOIN cues USING (lemma) WHERE kind = 'word'
    UNION
    SELECT review_id, aspect FROM normalized JOIN cues ON kind = 'phrase' AND contains(text_norm, term))"""

# Unigram and bigram counts for each cleaned review. Depends on CLEAN_REVIEWS_CTE.
TERM_COUNTS_CTE = """
worded AS (SELECT review_id, split, regexp_extract_all(text_norm, '[а-яa-z0-9]{2,}') AS words FROM clean),
paired AS (SELECT *, list_transform(words[2:], lambda word, i: words[i] || ' ' || word) AS pairs FROM worded),
term_counts AS (
    SELECT review_id, split, term, count(*) AS n
    FROM (SELECT review_id, split, unnest(list_concat(words, pairs)) AS term FROM paired) GROUP BY ALL)"""

# The saved rating MLP's prediction for each cleaned product. Depends on PRODUCTS_CTE.
SCORED_PRODUCTS_CTE = """
mlp AS (SELECT * FROM model_weights WHERE model = 'rating_mlp'),
numbers AS (
    SELECT nm_id, list((value - vals[1]) / vals[2] ORDER BY place) AS z
    FROM (SELECT nm_id, unnest([1, 2, 3, 4, 5]) AS place,
                 unnest(['price', 'n_reviews', 'n_photos', 'n_colors', 'title_len']) AS entry,
                 unnest([ln(1 + price), ln(1 + n_reviews), n_photos, n_colors, title_len]) AS value
          FROM products)
    JOIN mlp USING (entry) WHERE tensor = 'scale' GROUP BY nm_id),
network_inputs AS (
    SELECT products.*, list_concat(
        z,
        coalesce(categories.vals,
            (SELECT list_resize([]::DOUBLE[], max(len(vals)) - 7, 0) FROM mlp WHERE tensor = 'hidden')),
        coalesce(brands.vals, (SELECT vals FROM mlp WHERE tensor = 'brand_default')),
        [1::DOUBLE]) AS x,
        (SELECT list(vals ORDER BY entry) FROM mlp WHERE tensor = 'hidden') AS hidden_layer,
        (SELECT vals FROM mlp WHERE tensor = 'output') AS output_layer
    FROM products JOIN numbers USING (nm_id)
    LEFT JOIN mlp categories ON categories.tensor = 'category' AND categories.entry = category
    LEFT JOIN mlp brands ON brands.tensor = 'brand' AND brands.entry = brand),
scored AS (
    SELECT * EXCLUDE (x, hidden_layer, output_layer), list_dot_product(
        output_layer, list_append(list_transform(hidden_layer, lambda unit: greatest(list_dot_product(unit, x), 0)), 1)
    ) AS pred_rating
    FROM network_inputs)"""

# The saved TF-IDF model's prediction for each cleaned review. Depends on TERM_COUNTS_CTE.
SCORED_REVIEWS_CTE = """
linear AS (SELECT * FROM model_weights WHERE model = 'mark_linear'),
unit_values AS (
    SELECT review_id, vals, n * vals[1] / sqrt(sum(pow(n * vals[1], 2)) OVER (PARTITION BY review_id)) AS value
    FROM term_counts JOIN linear ON tensor = 'term' AND entry = term),
summands AS (
    SELECT review_id, unnest([1, 2, 3, 4, 5]) AS pred_mark, value * unnest(vals[2:]) AS part FROM unit_values
    UNION ALL
    SELECT review_id, unnest([1, 2, 3, 4, 5]), unnest((SELECT vals FROM linear WHERE tensor = 'bias')) FROM clean),
predicted AS (
    SELECT review_id, split, mark, pred_mark, top_score
    FROM (SELECT review_id, pred_mark, sum(part) AS top_score FROM summands GROUP BY ALL) JOIN clean USING (review_id)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY top_score DESC, pred_mark) = 1),
tested AS (SELECT * FROM predicted WHERE split = 'test'),
class_scores AS (
    SELECT label, coalesce(sum(hit) / nullif(sum(guess), 0), 0) AS "precision",
           coalesce(sum(hit) / nullif(sum(truth), 0), 0) AS recall,
           2 * sum(hit) / (sum(guess) + sum(truth)) AS f1, sum(truth)::BIGINT AS support
    FROM (SELECT mark AS label, 1 AS truth, 0 AS guess, (mark = pred_mark)::INT AS hit FROM tested
          UNION ALL SELECT pred_mark, 0, 1, 0 FROM tested)
    GROUP BY label)"""
