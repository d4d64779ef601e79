import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelflens.llm import queries
from shelflens.llm.attention import GatedAttention
from shelflens.llm.labelled import sample_labelled_documents
from shelflens.llm.passages import extract_passage_features
from shelflens.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    drop_low_quality,
    explain_quality,
    fit_quality,
    score_quality,
)
from shelflens.sizing import create_local_df
from tests.llm.corpus import (
    documents,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)


def generate_spam(rng):
    """Generate a synthetic spam passage."""
    return " ".join(f"{word.upper()}$$$" for word in words(rng, 50))


def generate_document(rng, has_spam, max_words=600):
    """Generate clean text, embedding a single spam passage if `has_spam` is true."""
    return " ".join(
        [
            generate_text(rng, rng.randrange(max_words)),
            generate_spam(rng) if has_spam else "",
            generate_text(rng, rng.randrange(max_words)),
        ]
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def scores(spark, model, texts):
    return np.array(
        [
            row.score
            for row in sorted(
                score_quality(make_documents_df(spark, texts), model).collect()
            )
        ]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = [int(doc_id % 4 > 0) for doc_id in range(400)]
    docs = make_documents_df(
        spark,
        [*[generate_document(rng, not is_clean) for is_clean in labels], None, ""],
    )
    edge_case_labels = [(1, 1), (2, 0), (400, 0), (401, None), (999, 0), (None, 1)]
    return docs.union(docs.where("doc_id < 5")), make_labels_df(
        spark, [*enumerate(labels), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality(*map(with_clashing_columns, labelled))


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    clean_scores, spam_scores = (
        scores(spark, model, [generate_document(rng, has_spam) for _ in range(100)])
        for has_spam in (False, True)
    )
    assert np.mean(clean_scores >= 0.3) >= 0.98 and np.mean(spam_scores < 0.3) >= 0.98


def test_attention_locates_spam_passage_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    clean_text = generate_text(rng, 5_000)
    spam_row, clean_row = sorted(
        explain_quality(
            make_documents_df(
                spark, [f"{clean_text} {generate_spam(rng)}", clean_text]
            ),
            model,
        ).collect()
    )
    spam_attention = [
        p.attention
        for p in spam_row.passages
        if p.start + p.length > len(clean_text.encode())
    ]
    assert (
        spam_row.score < 0.3 < clean_row.score
        and sum(spam_attention) > 0.5
        and len(spam_attention) < len(spam_row.passages) / 20
    )


def test_scores_match_per_passage_reference_implementation(spark, model):
    def compute_reference_score(text):
        data, net = (text or "").encode(), model.network
        n_passages = max(-(-len(data) // 512), 1)
        passages = [
            data[len(data) * n // n_passages : len(data) * (n + 1) // n_passages]
            for n in range(n_passages)
        ]
        embeddings = [
            np.tanh(
                extract_passage_features(pa.array([passage]), 512)[0] @ net.encoder
                + net.encoder_bias
            )
            for passage in passages
        ]
        weights = [
            np.exp(
                net.relevance @ (np.tanh(h @ net.content) / (1 + np.exp(-h @ net.gate)))
            )
            for h in embeddings
        ]
        return 1 / (
            1
            + np.exp(
                -np.average(embeddings, axis=0, weights=weights) @ net.output
                - net.output_bias[0]
            )
        )

    rng = random.Random(4)
    texts = [
        *[generate_document(rng, n % 2) for n in range(20)],
        generate_document(rng, True, 100_000),
        None,
        "",
        "a",
        "é" * 900,
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-9
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    shapes = [values.shape for values in GatedAttention.initial(5, 4, 0.5, rng)]
    weights, directions = (
        [rng.normal(size=shape) for shape in shapes] for _ in range(2)
    )

    def compute_loss(step):
        perturbed = GatedAttention(
            *[
                values + step * direction
                for values, direction in zip(weights, directions)
            ]
        )
        probabilities = perturbed.score(
            perturbed.encode(features),
            perturbed.attend(perturbed.encode(features), offsets),
            offsets,
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = GatedAttention(*weights).gradients(features, offsets, labels)
    directional_derivative = sum(
        np.sum(gradient * direction)
        for gradient, direction in zip(gradients, directions)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_sampling_deduplicates_and_respects_limits_without_truncating_texts(labelled):
    texts = {row.text or "" for row in labelled[0].collect()}
    full_sample, row_limited, byte_limited = (
        sample_labelled_documents(*labelled, "quality", *limits, seed=1).collect()
        for limits in [(1000, 10**9), (30, 10**9), (1000, 50_000)]
    )
    assert (
        len(full_sample),
        sum(row.label for row in full_sample),
        len(row_limited),
    ) == (401, 300, 30)
    assert (
        45_000 < sum(len(row.text.encode()) for row in byte_limited) <= 50_000
        and {row.text for row in byte_limited} <= texts
    )


def test_fit_is_independent_of_partitioning(labelled):
    (docs, labels), config = labelled, QualityTrainingConfig(max_rows=100, epochs=1)
    model_a, model_b = (
        fit_quality(docs.repartition(n), labels.repartition(n), config) for n in (1, 7)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_reloaded_model_preserves_weights_and_filters_without_modifying_rows(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    rng = random.Random(6)
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    clean_text = generate_text(rng, 200)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (1, clean_text),
                (1, clean_text),
                (None, clean_text),
                (2, generate_spam(rng)),
            ],
        )
    )
    assert all(map(np.array_equal, model.network, loaded.network))
    assert drop_low_quality(docs, loaded, 0.3).collect() == docs.collect()[:3]


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        list(scores(spark, model, ["ba", None])) == [0.5, 0.5]
        and len(scores(spark, model, [])) == 0
    )


def test_quality_scores_query_predicts_held_out_labels(spark, large_dir):
    scored = queries.quality_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    predictions_by_label = (
        scored[scored.held_out]
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
        .groupby("quality")
        .predicted
    )
    assert (
        predictions_by_label.mean()[1] > 0.99 and predictions_by_label.mean()[0] < 0.05
    )
