"""Query tests on small synthetic tables with hand-computed expected results."""

import math
from collections import Counter

import pytest

from shelflens.operators.complaints import rank_fix_priorities
from shelflens.plans import catalog, datasets, inputs, profiles
from shelflens.sizing import create_local_df
from shelflens.sources.tables import read_table
from tests.awkward import make_timestamp
from tests.support import to_sorted_rows, write_tables


def make_listing(seq, nm_id, rating, category="mugs", price=10.0, n_reviews=1):
    return (
        seq,
        nm_id,
        "name",
        "brand",
        category,
        1,
        price,
        rating,
        n_reviews,
        1,
        "",
        0,
        None,
    )


LISTINGS = [
    *[
        make_listing(n, n, rating)
        for n, rating in enumerate([1.0, 4.0, 4.25, 4.5, 4.75, 5.0], start=1)
    ],
    make_listing(7, 7, 3.0, "lamps"),
    make_listing(8, 1, 2.0, "lamps"),
    make_listing(9, 9, 0.0, price=None),
    make_listing(10, 9, 4.0),
    make_listing(11, 11, 0.0),
    make_listing(12, 12, 4.0, n_reviews=0),
]
REVIEWS = [
    (review_id, nm_id, "mugs", mark, None, text, None)
    for review_id, nm_id, mark, text in [
        (0, 1, 1, "цена и брак"),
        (1, 1, 1, "цена и брак"),
        (2, 1, 2, "Цена, размер"),
        (3, 1, 5, "размер"),
        (4, 2, 5, "размер"),
        (5, 3, 1, "ничего"),
        (6, 3, 5, "брак"),
        (7, 4, 1, "брак"),
        (8, 5, 1, "😡"),
        (10, 4, 2, "плохо"),
    ]
]
LEXICON = [
    ("defect", "word", "брак"),
    ("size", "word", "размер"),
    ("price", "word", "цена"),
]
RUNS = [
    (run_id, "study", task, name, make_timestamp(started), [])
    for run_id, task, name, started in [
        ("a", "rating", "mlp_small", 0),
        ("b", "rating", "mlp_small", 2),
        ("c", "rating", "mlp_deep", 1),
        ("d", "rating", "ridge", 3),
        ("e", "rating", "final_test", 4),
        ("f", "rating", "diverged", 5),
        ("g", "mark", "cnn_wide", 0),
        ("h", "mark", "cnn", 1),
    ]
]
METRICS = [
    (*point, make_timestamp(9))
    for point in [
        ("a", "best_val_rmse", 0, 0.01),
        ("b", "val_rmse", 1, 0.125),
        ("b", "val_rmse", 2, 0.25),
        ("c", "best_val_rmse", 0, 0.25),
        ("c", "val_rmse", 1, 0.9),
        ("d", "val_rmse", 0, 0.123456),
        ("d", "val_mae", 0, 0.1),
        ("e", "val_rmse", 0, 0.0),
        ("e", "test_rmse", 0, 0.25),
        ("e", "test_mae", 0, 0.123456),
        ("e", "test_rmse_baseline", 0, 0.25),
        ("e", "test_rmse_mean", 0, math.nan),
        ("f", "val_rmse", 1, math.nan),
        ("g", "best_val_macro_f1", 0, 0.5),
        ("h", "val_macro_f1", 1, 0.75),
    ]
]
TRAINER_LOG = [
    ("g", 1, 0.5, 3.0, None, None, None),
    ("g", 2, 1.0, None, 2.0, 0.5, None),
    ("g", 3, 1.5, 1.5, 1.25, 0.25, None),
    ("g", 4, 2.5, 1.0, None, 0.5, 0.75),
    ("g", 5, None, 9.0, 9.0, 0.99, 9.0),
    ("g", 6, 3.0, None, None, None, None),
]
RESPONSES = [
    (
        response_id,
        "mug",
        "popular",
        page_no,
        attempt,
        version,
        status,
        make_timestamp(9 - response_id),
        body,
    )
    for response_id, page_no, attempt, version, status, body in [
        (1, 1, 1, "v5", 200, '{"data": {"products": []}}'),
        (2, 1, 2, "v4", 200, '{"data": {"products": [{"id": 9}]}}'),
        (3, 1, 2, "v5", 200, '{"data": {"products": [{"id": 7}, {}, {"id": 7}]}}'),
        (3, 1, 2, "v5", 200, '{"data": {"products": [{"id": 7}, {}, {"id": 7}]}}'),
        (4, 1, 3, "v5", 200, '{"data": {"products": [{"id": 8}]}}'),
        (5, 2, 1, "v5", 429, '{"data": {"products": [{"id": 8}]}}'),
    ]
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    marketplace_tables = {
        "listings": LISTINGS,
        "reviews": REVIEWS,
        "lexicon": LEXICON,
        "search_responses": RESPONSES,
    }
    tracking_tables = {"runs": RUNS, "run_metrics": METRICS, "trainer_log": TRAINER_LOG}
    return write_tables(
        tmp_path_factory.mktemp("by-hand"), **marketplace_tables, **tracking_tables
    )


def test_correlation_matrix_for_three_products(spark, tmp_path):
    listings = [
        make_listing(n, n, float(n), price=price, n_reviews=4 - n)
        for n, price in [(1, 10.0), (2, 30.0), (3, 20.0)]
    ]
    rows = to_sorted_rows(
        profiles.correlation_matrix(spark, write_tables(tmp_path, listings=listings))
    )
    upper_triangle = {
        ("rating", "price"): 0.5,
        ("rating", "n_reviews"): -1,
        ("price", "n_reviews"): -0.5,
    }
    expected = (
        upper_triangle
        | {(b, a): r for (a, b), r in upper_triangle.items()}
        | {(a, a): 1 for pair in upper_triangle for a in pair}
    )
    assert len(rows) == 36 and {
        (a, b): r for a, b, r in rows if r is not None
    } == pytest.approx(expected)


def test_fix_priorities_use_negative_reviews_and_break_ties_by_aspect_order(
    spark, data_dir
):
    predictions = [(1, 4.25), (2, 4.0), (3, 4.25), (4, 4.5), (5, 1.0), (6, 1.0)]
    predictions_df = create_local_df(
        spark, predictions, "nm_id BIGINT, pred_rating DOUBLE"
    )
    result = rank_fix_priorities(
        predictions_df,
        read_table(spark, data_dir, "reviews"),
        inputs.load_aspect_rules(spark, data_dir),
    )
    assert to_sorted_rows(result) == [
        (1, 2, 4.0, 1, 1, "size", 1),
        (2, 1, 4.25, 2, 1, "price", 2),
        (2, 1, 4.25, 2, 2, "defect", 1),
        (2, 1, 4.25, 2, 3, "size", 1),
        (3, 3, 4.25, 1, 1, "—", 0),
    ]


def test_balancing_downsamples_to_minority_class_size(spark, data_dir):
    rows = sorted(datasets.balanced_subsample(spark, data_dir).collect())
    sampled_rows = [row for row in rows if row.position]
    assert [row.review_id for row in rows] == [0, 2, 3, 4, 5, 6, 10] and {
        row.per_class for row in rows
    } == {2}
    assert Counter(row.mark for row in sampled_rows) == {1: 2, 2: 2, 5: 2}
    assert sorted(row.position for row in sampled_rows) == [1, 2, 3, 4, 5, 6]
