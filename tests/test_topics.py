"""Tests for topic models, using synthetic reviews with known topics."""

import math
import random

import numpy as np
import pytest
from pyspark import RDD

from shelflens.models import topics
from shelflens.operators import terms
from shelflens.operators.lexicon import fetch_stop_words
from shelflens.plans import inputs
from shelflens.plans import topics as queries
from shelflens.sizing import create_local_df
from shelflens.sources.tables import read_table
from shelflens.workspace import run_concurrently
from tests.support import assert_same_rows

THEMES = [
    frozenset(f"{stem}{suffix}" for suffix in "абвгдежз")
    for stem in ("брак", "цен", "размер", "курьер", "запах")
]


def make_synthetic_topics_df(spark, n_topics):
    rng = random.Random(12)
    texts = [
        " ".join(rng.choices(sorted(THEMES[index % n_topics]), k=10))
        for index in range(400)
    ]
    rows = [
        (index, "mugs" if index < 200 else "lamps", text)
        for index, text in enumerate(texts)
    ]
    sparse_rows = [
        (1000 + index, "few words", "мало слов" if index % 2 else "!")
        for index in range(20)
    ]
    return create_local_df(
        spark, rows + sparse_rows, "review_id BIGINT, category STRING, text_norm STRING"
    )


def test_digamma():
    euler_gamma = 0.5772156649015329
    assert topics._digamma(np.array([0.5, 1, 3])) == pytest.approx(
        [-euler_gamma - math.log(4), -euler_gamma, 1.5 - euler_gamma], abs=1e-8
    )


def test_lda_recovers_topics_per_category(spark):
    result = topics.fit_lda_topics(
        terms.count_topic_terms(make_synthetic_topics_df(spark, 4), [])
    ).toPandas()
    assert set(result.category) == {"mugs", "lamps"} and len(result) == 64
    for _, category_topics in result.groupby("category"):
        assert set(category_topics.groupby("topic").word.agg(frozenset)) == set(
            THEMES[:4]
        )
        assert category_topics.groupby("topic").weight.sum().between(0.95, 1).all()


def test_lda_is_independent_of_join_strategy_and_other_categories(spark):
    counts = terms.count_topic_terms(make_synthetic_topics_df(spark, 4), [])
    single_category_df = topics.fit_lda_topics(
        counts.where("category = 'mugs'"), passes=2, max_held_values=1
    )
    assert_same_rows(
        single_category_df,
        topics.fit_lda_topics(counts, passes=2).where("category = 'mugs'"),
    )


def test_nmf_recovers_topics_with_near_optimal_reconstruction_error(spark):
    reviews = make_synthetic_topics_df(spark, 5).where("category != 'few words'")
    result = topics.fit_nmf_topics(reviews, []).toPandas()
    assert set(result.groupby("topic").term.agg(frozenset)) == set(THEMES)

    tfidf = terms.compute_tfidf_weights(
        reviews, terms.fetch_vocabulary(terms.build_tfidf_vocabulary(reviews, 3000, 5))
    ).toPandas()
    squared_singular_values = (
        np.linalg.svdvals(
            tfidf.pivot(index="review_id", columns="term", values="weight").fillna(0)
        )
        ** 2
    )
    error_lower_bound = math.sqrt(
        squared_singular_values[5:].sum() / squared_singular_values.sum()
    )
    (error,) = set(result.relative_error)
    assert error_lower_bound - 1e-9 <= error < error_lower_bound + 0.01


def test_topics_are_independent_of_block_size_and_task_count(spark):
    reviews = make_synthetic_topics_df(spark, 5)
    layouts = [{}, {"block_entries": 100, "n_tasks": 2}]
    counts = terms.count_topic_terms(reviews, [])
    assert_same_rows(
        *[topics.fit_lda_topics(counts, passes=2, **layout) for layout in layouts]
    )
    baseline, repartitioned = (
        topics.fit_nmf_topics(reviews, [], **layout).toPandas() for layout in layouts
    )
    assert list(baseline.term) == list(repartitioned.term) and list(
        baseline.weight
    ) == pytest.approx(list(repartitioned.weight), abs=1e-5)


def test_nnls_raises_on_nan_instead_of_looping():
    with pytest.raises(FloatingPointError):
        topics._solve_nnls(
            np.eye(2), np.array([[1.0], [math.nan]]), np.zeros((2, 1)), 1e-5
        )


def test_nmf_terms_are_stable_under_tighter_tolerance(spark, small_dir):
    stop_words = fetch_stop_words(read_table(spark, small_dir, "lexicon"), "general")
    baseline_df, tight_tolerance_df = run_concurrently(
        spark,
        lambda: queries.nmf_topics(spark, small_dir),
        lambda: topics.fit_nmf_topics(
            inputs.reviews(spark, small_dir).where("mark <= 2"),
            stop_words,
            tolerance=1e-6,
        ),
    )
    assert_same_rows(
        *[
            df.select("topic", "term_rank", "term")
            for df in (baseline_df, tight_tolerance_df)
        ]
    )


def test_lda_requires_at_least_eight_words(spark, awkward_dir):
    assert queries.lda_topics(spark, awkward_dir).isEmpty()


def test_nmf_requires_at_least_eight_terms(spark, awkward_dir):
    assert topics.fit_nmf_topics(
        make_synthetic_topics_df(spark, 5).where("category = 'few words'"), []
    ).isEmpty()
    # These reviews have exactly eight terms in two patterns, which five topics can reconstruct.
    result = queries.nmf_topics(spark, awkward_dir).toPandas()
    assert (len(result), result.term.nunique()) == (
        40,
        8,
    ) and result.relative_error.max() < 0.01


def test_lda_collects_one_aggregate_per_pass_regardless_of_task_count(
    spark, monkeypatch
):
    counts = terms.count_topic_terms(make_synthetic_topics_df(spark, 4), [])
    original_collect = RDD.collect
    collected = []
    expected = topics.fit_lda_topics(counts, passes=2, block_entries=300, n_tasks=1)

    def spy_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "collect", spy_collect)
    actual = topics.fit_lda_topics(counts, passes=2, block_entries=300, n_tasks=8)
    assert [len(aggregates) for aggregates in collected] == [1, 1]
    assert_same_rows(actual, expected)
