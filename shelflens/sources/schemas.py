"""Schemas for the input tables, intermediate tables and stored summaries."""

from shelflens.domain import ASPECT_FLAGS

PRODUCT = """STRUCT<
    id: BIGINT, name: STRING, brand: STRING, supplier: STRING, subjectId: BIGINT,
    reviewRating: DOUBLE, rating: DOUBLE, feedbacks: BIGINT, pics: INT, salePriceU: BIGINT, priceU: BIGINT,
    colors: ARRAY<STRUCT<name: STRING>>,
    sizes: ARRAY<STRUCT<price: STRUCT<total: BIGINT, product: BIGINT, basic: BIGINT>>>>"""
PRODUCT_ID_ONLY = "STRUCT<id: BIGINT>"

CATALOG = """seq BIGINT, nm_id BIGINT, name STRING, brand STRING, category STRING, subject_id BIGINT, price DOUBLE,
    rating DOUBLE, n_reviews BIGINT, n_photos INT, colors STRING, n_colors INT, supplier STRING"""
CLEAN_CATALOG = """nm_id BIGINT, name STRING, brand STRING, category STRING, price DOUBLE, rating DOUBLE,
    n_reviews BIGINT, n_photos INT, n_colors INT, title_len INT"""

REVIEWS = "review_id BIGINT, nm_id BIGINT, category STRING, mark INT, color STRING, text STRING, answer STRING"
CLEAN_REVIEWS = f"{REVIEWS}, text_norm STRING, n_words INT, " + ", ".join(
    f"{flag} BOOLEAN" for flag in ASPECT_FLAGS
)

MODEL_WEIGHTS = "model STRING, tensor STRING, entry STRING, vals ARRAY<DOUBLE>"

TABLES = {
    "search_plan": "plan_no BIGINT, category STRING, query_text STRING, sort_order STRING",
    "search_pages": "page_path STRING, saved_at TIMESTAMP_NTZ, body STRING",
    "search_responses": """response_id BIGINT, query_text STRING, sort_order STRING, page_no INT, attempt INT,
        api_version STRING, http_status INT, received_at TIMESTAMP_NTZ, body STRING""",
    "feedback_lines": "line_id BIGINT, file_name STRING, line STRING",
    "listings": CATALOG,
    "reviews": REVIEWS,
    "runs": """run_id STRING, experiment STRING, task STRING, run_name STRING, start_time TIMESTAMP_NTZ,
        params ARRAY<STRUCT<name: STRING, setting: STRING>>""",
    "run_metrics": "run_id STRING, metric STRING, step INT, metric_value DOUBLE, logged_at TIMESTAMP_NTZ",
    "trainer_log": """run_id STRING, record_no BIGINT, epoch DOUBLE, loss DOUBLE, eval_val_loss DOUBLE,
        eval_val_macro_f1 DOUBLE, eval_train_macro_f1 DOUBLE""",
    "lexicon": "list_name STRING, kind STRING, term STRING",
    "lemmas": "word STRING, lemma STRING",
    "model_weights": MODEL_WEIGHTS,
    "transformer_vocab": "token_id BIGINT, token STRING",
    "transformer_weights": MODEL_WEIGHTS,
}

COLLECTION_SUMMARY = """collected_at DATE, target BIGINT, max_pages INT, complete BOOLEAN, n_products BIGINT,
    by_category MAP<STRING, STRUCT<n_products: BIGINT, reason: STRING, blocked_path: STRING>>"""
SAMPLING_SUMMARY = """n_matched BIGINT, valid_by_mark MAP<STRING, BIGINT>, sampled_by_mark MAP<STRING, BIGINT>,
    cap BIGINT, seed BIGINT"""
CLASS_WEIGHTS = "train_counts MAP<STRING, BIGINT>, weights MAP<STRING, DOUBLE>"
SNAPSHOT = f"""collected_at DATE, link_key STRING,
    collection STRUCT<{COLLECTION_SUMMARY}>,
    catalog STRUCT<n_products BIGINT, by_category MAP<STRING, BIGINT>, rating_mean DOUBLE, price_median DOUBLE>,
    reviews STRUCT<n_reviews BIGINT, by_mark MAP<STRING, BIGINT>, by_category MAP<STRING, BIGINT>>,
    sampling STRUCT<{SAMPLING_SUMMARY}>"""
