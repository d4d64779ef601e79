"""Check the test-set accuracy of the model training queries with their default settings.

The tables are synthetic with a known signal: brand determines a product's rating, and a single
sentiment word determines a review's mark. The edge-case rows from ``tests.awkward`` are included.
"""

import random

import numpy as np
import pytest

from shelflens.plans import marks
from tests import awkward
from tests.support import macro_f1, started_ahead, write_tables

SENTIMENT_WORDS = ("ужасно", "плохо", "средне", "хорошо", "отлично")
N_PRODUCTS, N_REVIEWS = 700 + 9, 400 + 23


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    rng = random.Random(15)
    listings = list(awkward.LISTINGS)
    reviews = list(awkward.REVIEWS)
    for nm_id in range(1000, 1700):
        brand = rng.randrange(12)
        category = rng.choice(["mugs", "lamps"])
        price = rng.uniform(50, 900)
        rating = 2.5 + brand / 5 + rng.uniform(-0.1, 0.1)
        listings.append(
            (
                nm_id,
                nm_id,
                "товар",
                f"brand {brand}",
                category,
                1,
                price,
                rating,
                5,
                2,
                "",
                0,
                None,
            )
        )
    for review_id in range(1000, 1400):
        mark = rng.randint(1, 5)
        reviews.append(
            (
                review_id,
                review_id,
                "mugs",
                mark,
                None,
                f"{SENTIMENT_WORDS[mark - 1]} в целом",
                None,
            )
        )
    data_dir = write_tables(
        tmp_path_factory.mktemp("planted"), listings=listings, reviews=reviews
    )
    with started_ahead(
        request, lambda query: query(spark, data_dir).toPandas()
    ) as futures:
        yield futures


@pytest.fixture
def result(results, request, query):
    return results[request.node.name].result()


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(marks.train_mark_models)
def test_train_mark_models_selects_best_architecture(result):
    assert (
        set(result.architecture) == {"tfidf", "cnn", "bilstm"}
        and (result.test_macro_f1 > 0.85).all()
    )
    ranked = result.sort_values(
        ["val_macro_f1", "architecture"], ascending=[False, True]
    )
    assert list(ranked.selected) == [True, False, False]
    assert set(result.n_train + result.n_val + result.n_test) == {N_REVIEWS}


@parametrize_queries(marks.mark_grid_search)
def test_mark_grid_search_tunes_best_architecture(result):
    best_architecture = result.architecture[result.val_macro_f1[:2].idxmax()]
    assert (
        list(result.architecture) == ["cnn", "bilstm", *[best_architecture] * 4]
        and result.best_epoch.between(1, 10).all()
    )
    assert list(np.flatnonzero(result.selected)) == [result.val_macro_f1.idxmax()]


@parametrize_queries(
    marks.bilstm_mark_classifier,
    marks.cnn_mark_classifier,
    marks.word_vector_mark_classifier,
    marks.tfidf_mark_classifier,
)
def test_mark_classifier_exceeds_macro_f1_threshold(result):
    test_rows = result[result.split == "test"]
    assert (
        result.review_id.nunique() == len(result) == N_REVIEWS
        and result.pred_mark.between(1, 5).all()
    )
    assert macro_f1(test_rows.mark, test_rows.pred_mark) > 0.85
