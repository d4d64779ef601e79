import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelflens.llm.mixing import (
    OTHER_LEVEL,
    MixtureRecipe,
    fit_mixture,
    rake,
    sample_mixture,
    with_sampling_columns,
)
from shelflens.sizing import create_local_df
from tests.llm.corpus import generate_text, with_clashing_columns, words

SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"
UNIT_SQUARE_CORNERS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])


def drawn(docs, recipe):
    rows = with_sampling_columns(docs, fit_mixture(docs, recipe)).collect()
    return pd.DataFrame([row.asDict() | row.levels for row in rows])


def compute_token_shares(rows, dimension, weight_col):
    tokens = (rows.n_tokens * rows[weight_col]).groupby(rows[dimension]).sum()
    return (tokens / tokens.sum()).to_dict()


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(12_000):
        source = rng.choice(["web"] * 6 + ["books", "books", "news", None])
        lang = rng.choice(
            ["en", "de"] if source == "books" else ["en", "en", "en", "de"]
        )
        rows.append(
            (
                doc_id,
                generate_text(rng, rng.randrange(30 if source == "books" else 15) + 5),
                source,
                lang,
            )
        )
    return create_local_df(spark, rows, SCHEMA)


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 100])
    probabilities, gap = rake(
        UNIT_SQUARE_CORNERS, tokens, [np.ones(2), np.ones(2)], token_share=120 / 700
    )
    assert probabilities * tokens == pytest.approx([40, 20, 20, 40]) and gap < 1e-8


def test_raking_fully_samples_rare_level_and_reports_gap_for_conflicting_targets():
    probabilities, gap = rake(
        np.array([[0, 1]]), np.array([900.0, 100]), [np.ones(2)], token_share=0.55
    )
    assert probabilities == pytest.approx([0.5, 1]) and gap < 1e-8
    probabilities, gap = rake(
        UNIT_SQUARE_CORNERS[:, [0, 3]],
        np.array([50.0, 50]),
        [np.array([3, 1]), np.array([1, 3])],
        0.4,
    )
    assert np.isfinite(probabilities).all() and gap == pytest.approx(0.5)


def test_expected_and_sampled_token_shares_match_all_three_marginals(docs):
    targets = {
        "source": {"web": 0.5, "books": 0.3, "news": 0.2},
        "lang": {"en": 0.6, "de": 0.4},
    }
    targets["topic"] = {str(topic): 1 / 8 for topic in range(8)}
    rows = drawn(docs, MixtureRecipe(targets, token_share=0.3))
    assert not rows[rows.source == OTHER_LEVEL].probability.any()
    rows = rows[rows.source != OTHER_LEVEL]
    assert (rows.n_tokens * rows.probability).sum() == pytest.approx(
        0.3 * rows.n_tokens.sum()
    )
    for dimension, target_shares in targets.items():
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            target_shares, abs=1e-6
        )
        assert compute_token_shares(rows, dimension, "selected") == pytest.approx(
            target_shares, abs=0.025
        )


def test_default_shares_use_sqrt_weighting_and_nulls_map_to_other_level(docs):
    rows = drawn(docs, MixtureRecipe({"source": None}, token_share=0.4)).assign(whole=1)
    sqrt_shares = pd.Series(compute_token_shares(rows, "source", "whole")) ** 0.5
    assert set(sqrt_shares.index) == {"web", "books", "news", OTHER_LEVEL}
    assert compute_token_shares(rows, "source", "probability") == pytest.approx(
        (sqrt_shares / sqrt_shares.sum()).to_dict()
    )


def test_high_cardinality_dimension_meets_every_target(spark):
    sizes = {f"site{rank}": 5000 // rank for rank in range(1, 1001)}
    cells = [
        ("a " * n * multiplier, source, lang)
        for source, n in sizes.items()
        for lang, multiplier in (("en", 3), ("de", 2))
    ]
    docs = create_local_df(
        spark, [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    rows = drawn(docs, MixtureRecipe({"source": None, "lang": None}))
    assert set(rows.source) == set(sizes)

    available_tokens = rows.n_tokens.groupby(rows.source).sum()
    expected_tokens = (rows.n_tokens * rows.probability).groupby(rows.source).sum()
    targets = np.minimum(
        available_tokens,
        expected_tokens["site1"]
        * (available_tokens / available_tokens["site1"]) ** 0.5,
    )
    assert expected_tokens.to_dict() == pytest.approx(targets.to_dict())
    assert expected_tokens.sum() == pytest.approx(0.6 * available_tokens.sum())
    assert (rows[rows.source.isin(list(sizes)[100:])].probability == 1).all()


@pytest.mark.parametrize(
    "recipe",
    [
        MixtureRecipe({"source": None, "topic": None}, 0.7),
        MixtureRecipe(
            {"source": {"web": 3, "news": 0, OTHER_LEVEL: 1}, "topic": None}, 0.3
        ),
        MixtureRecipe({"source": None}, 1.0),
        MixtureRecipe({"source": {}}),
    ],
)
def test_distributed_fit_matches_local_fit(docs, recipe):
    local, distributed = (
        drawn(docs, variant).sort_values("doc_id")
        for variant in (recipe, replace(recipe, local_cells=0))
    )
    assert list(distributed.probability) == pytest.approx(list(local.probability))
    assert list(distributed.selected) == list(local.selected) and list(
        distributed.levels
    ) == list(local.levels)


def test_sampling_preserves_rows_and_is_independent_of_partitioning(docs):
    docs = with_clashing_columns(docs)
    recipe = MixtureRecipe({"source": None, "lang": None, "topic": None})
    input_dfs = docs, docs.repartition(5)
    sample, repartitioned_sample = (
        sorted(sample_mixture(df, fit_mixture(df, recipe)).collect())
        for df in input_dfs
    )
    assert (
        sample == repartitioned_sample
        and 0 < len(sample)
        and set(sample) < set(docs.collect())
    )


def test_recovers_synthetic_topics_across_languages(spark):
    rng, rows = random.Random(2), []
    filler_words, topic_words = (
        [words(rng, 30, longest=6) for _ in range(count)] for count in (2, 8)
    )
    for doc_id in range(1600):
        text = " ".join(
            rng.choices(filler_words[doc_id // 800], k=80)
            + rng.choices(topic_words[doc_id % 8], k=25)
        )
        rows.append((doc_id, text, None, f"language {doc_id // 800}"))
    result = drawn(create_local_df(spark, rows, SCHEMA), MixtureRecipe({"topic": None}))
    counts = pd.crosstab(result.doc_id % 8, result.topic)
    assert counts.idxmax(axis=1).nunique() == 8 and counts.max(
        axis=1
    ).sum() >= 0.99 * len(rows)


def test_probabilities_match_reference_raking_including_duplicate_rows(docs):
    targets = {
        "source": {"web": 0.5, "books": 0.3, "news": 0.2},
        "lang": {"en": 0.6, "de": 0.4},
    }
    non_null_df = docs.where("source IS NOT NULL")
    rows = drawn(
        non_null_df.union(non_null_df.where("source = 'news' AND lang = 'de'")),
        MixtureRecipe(targets, token_share=0.3),
    )
    fitted = tokens = rows.pivot_table("n_tokens", "source", "lang", "sum")
    for _ in range(100):
        fitted = fitted.mul(pd.Series(targets["source"]) / fitted.sum(axis=1), axis=0)
        fitted = fitted * pd.Series(targets["lang"]) / fitted.sum()
    expected = (0.3 * rows.n_tokens.sum() * fitted / tokens).stack().to_dict()
    assert rows.groupby(
        ["source", "lang"]
    ).probability.max().to_dict() == pytest.approx(expected)
    assert (rows.groupby("doc_id").selected.nunique() == 1).all()


def test_logs_missed_target(spark, caplog):
    docs = create_local_df(
        spark, [(1, "a", "web", "en"), (2, "b", "books", "de")], SCHEMA
    )
    recipe = MixtureRecipe(
        {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "de": 3}}, 0.4
    )
    assert (
        fit_mixture(docs, recipe).gap == pytest.approx(0.5)
        and "missed by 50.0%" in caplog.text
    )


def test_handles_null_empty_and_very_long_texts(spark):
    texts = [None, "", "planet " * 300_000, "a planet, a moonlet and a planet"]
    rows = drawn(
        create_local_df(spark, [(None, text, None, None) for text in texts], SCHEMA),
        MixtureRecipe({"topic": None}, 1.0),
    )
    assert sorted(rows.n_tokens) == [1, 1, 8, 300_001] and rows.selected.all()
    assert set(rows[rows.n_tokens == 1].topic) == {"0"}


def test_uses_existing_topic_column(spark):
    docs = create_local_df(
        spark,
        [(1, "a", "law"), (2, "b", "art")],
        "doc_id BIGINT, text STRING, topic STRING",
    )
    assert sample_mixture(
        docs, fit_mixture(docs, MixtureRecipe({"topic": {"art": 1}}, 1.0))
    ).collect() == [(2, "b", "art")]


def test_empty_input_returns_no_rows(spark):
    assert drawn(
        create_local_df(spark, [], SCHEMA),
        MixtureRecipe({"source": None, "lang": {"en": 1}}),
    ).empty
