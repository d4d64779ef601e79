import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm import subword_bags
from shelflens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from shelflens.llm.words import TokenizedTexts
from shelflens.sizing import create_local_df
from tests.llm.corpus import (
    documents,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)

# Synthetic insults, plus misspelled variants that never appear in the training data.
INSULTS = ["grumblewit", "snarkface", "dunderclod", "fizzgig"]
MISSPELLED_INSULTS = ["grumblew1t", "SNARKFASE", "dundercl0d!", "fizzzgig"]


def generate_text_with_insults(rng, insults):
    tokens = words(rng, rng.randint(30, 300))
    tokens += rng.choices(insults, k=len(tokens) // 25 + 1) if insults else []
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


def scores(spark, model, texts):
    return np.array(
        [
            row.score
            for row in sorted(
                score_toxicity(make_documents_df(spark, texts), model).collect()
            )
        ]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    toxic_flags = [int(doc_id % 8 == 0) for doc_id in range(480)]
    docs = make_documents_df(
        spark,
        [
            *[generate_text_with_insults(rng, INSULTS * flag) for flag in toxic_flags],
            None,
            "",
        ],
    )
    return docs, make_labels_df(
        spark,
        [
            *enumerate(toxic_flags),
            (0, 1),
            (8, 0),
            (480, 0),
            (481, None),
            (999, 1),
            (None, 1),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*map(with_clashing_columns, labelled))


def test_detects_insults_and_unseen_misspellings_in_held_out_texts(spark, model):
    rng = random.Random(2)
    for insults, min_rate, max_rate in (
        ([], 0, 0.02),
        (INSULTS, 0.98, 1),
        (MISSPELLED_INSULTS, 0.9, 1),
    ):
        assert (
            min_rate
            <= np.mean(
                scores(
                    spark,
                    model,
                    [generate_text_with_insults(rng, insults) for _ in range(100)],
                )
                >= 0.3
            )
            <= max_rate
        )


def test_learns_rare_insult_from_two_labelled_examples(spark):
    rng = random.Random(5)
    insults_per_doc = [INSULTS[:1]] * 2 + [INSULTS[1:]] * 28 + [[]] * 210
    docs = make_documents_df(
        spark, [generate_text_with_insults(rng, insults) for insults in insults_per_doc]
    )
    model = fit_toxicity(
        docs,
        make_labels_df(
            spark,
            [
                (doc_id, int(bool(insults)))
                for doc_id, insults in enumerate(insults_per_doc)
            ],
        ),
    )
    assert (
        np.mean(
            scores(
                spark,
                model,
                [generate_text_with_insults(rng, INSULTS[:1]) for _ in range(50)],
            )
            >= 0.3
        )
        >= 0.9
    )


def test_long_texts_are_not_truncated_and_empty_texts_are_non_toxic(spark, model):
    clean_text = generate_text(random.Random(3), 100_000)
    actual = scores(
        spark, model, [clean_text + " snarkface" * 6000, clean_text, None, "", "?!"]
    )
    assert actual[0] > 0.9 and actual[1:].max() < 0.3 and len(set(actual[2:])) == 1


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(1, "ba"), (1, "ba"), (None, None), (2, "snarkface " * 5)])
    )
    assert drop_toxic(docs, model, 0.3).collect() == docs.collect()[:3]


def test_sampling_and_training_are_independent_of_partitioning(labelled):
    (docs, labels), config = labelled, TrainingConfig(
        max_rows=200, epochs=1, min_visits=0
    )
    first_model, second_model = (
        fit_toxicity(docs.repartition(n), labels.repartition(n), config) for n in (1, 7)
    )
    assert first_model.embeddings.any() and np.array_equal(
        first_model.embeddings, second_model.embeddings
    )


def reference_ngram_hashes(text):
    """Yield the hash of each byte n-gram of each word, without vectorization."""
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        padded = b"\0" + word.encode() + b"\0"
        for ngram in (
            padded[start : start + n]
            for n in range(3, 9)
            for start in range(len(padded) + 1 - n)
        ):
            yield reduce(
                lambda acc, byte: (acc + byte) * 0x9E3779B1 % 2**32, ngram, 1
            ) >> 11


def test_scores_match_reference_embedding_average(spark, model):
    rng, expected = random.Random(6), []
    texts = [
        *[generate_text_with_insults(rng, INSULTS * (n % 2)) for n in range(10)],
        "Fizzgig, ko!",
        "snark_face é",
        None,
    ]
    for text in texts:
        n_words = len(re.findall(r"[^\W_]+", text or ""))
        average = (
            model.embeddings[list(reference_ngram_hashes(text))]
            .astype(float)
            .sum(axis=0)
            * 100
            / (n_words + 40)
        )
        exp_logits = np.exp(average @ model.output + model.bias)
        expected.append(exp_logits[1] / exp_logits.sum())
    assert scores(spark, model, texts) == pytest.approx(expected, abs=1e-6)


def test_each_epoch_trains_on_all_ngrams_of_sampled_texts(labelled, monkeypatch):
    text_counts = Counter()
    original_bags_of = subword_bags.bags_of
    monkeypatch.setattr(
        subword_bags,
        "bags_of",
        lambda texts: text_counts.update(texts.to_pylist()) or original_bags_of(texts),
    )
    fitted = fit_toxicity(*labelled, TrainingConfig(epochs=2, min_visits=0))
    assert len(text_counts) == 481 and set(text_counts.values()) == {2}
    input_hashes = {
        ngram_hash
        for text in text_counts
        for ngram_hash in reference_ngram_hashes(text)
    }
    trained_hashes = set(np.flatnonzero(fitted.embeddings.any(axis=1)))
    assert trained_hashes <= input_hashes and len(trained_hashes) > 0.99 * len(
        input_hashes
    )


def test_training_deduplicates_rows_and_joins_labels_on_doc_id(spark):
    rows = [(0, "ba be"), (1, "snarkface " * 9), (1, "fizzgig " * 9)]
    labels = make_labels_df(spark, [(0, 0), (1, 1)])
    baseline_model, duplicates_model = (
        fit_toxicity(documents(spark, train_rows), labels)
        for train_rows in (rows, rows + rows[:2] * 3)
    )
    assert np.array_equal(baseline_model.embeddings, duplicates_model.embeddings)
    assert list(scores(spark, baseline_model, [text for _, text in rows]) >= 0.3) == [
        False,
        True,
        True,
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = ["fizzgig ko", "ko"]
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert list(scores(spark, loaded, texts)) == list(scores(spark, model, texts))


@pytest.mark.parametrize("rows", [[], [(0, 0)]])
def test_model_trained_without_toxic_labels_predicts_non_toxic(spark, rows):
    model = fit_toxicity(
        make_documents_df(spark, ["ba be"]), make_labels_df(spark, rows)
    )
    assert (
        scores(spark, model, ["snarkface"])[0] < 0.01
        and len(scores(spark, model, [])) == 0
    )


def test_ngrams_respect_word_boundaries_and_are_unaffected_by_slicing(monkeypatch):
    monkeypatch.setattr(subword_bags, "SLICE_BYTES", 7)
    texts = ["a", "", "abcdefghijk ab", "ab"]
    text_indices, hashes = map(
        np.concatenate,
        zip(
            *subword_bags.iter_ngram_hashes(
                TokenizedTexts.alphanumeric(pa.array(texts))
            )
        ),
    )
    for i, text in enumerate(texts):
        padded_words = [f" {word} " for word in text.split()]
        ngrams = [
            word[start : start + n]
            for word in padded_words
            for n in range(3, 9)
            for start in range(len(word) + 1 - n)
        ]
        assert (np.sum(text_indices == i), len(set(hashes[text_indices == i]))) == (
            len(ngrams),
            len(set(ngrams)),
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    bags = rng.random((5, 4))
    labels = np.array([0, 1, 1, 0, 1])
    weights = [rng.normal(size=shape) for shape in [(4, 3), (3, 2), 2]]
    directions = [rng.normal(size=values.shape) for values in weights]

    def loss(step):
        embeddings, output, bias = (
            values + step * direction for values, direction in zip(weights, directions)
        )
        label_probs = subword_bags.softmax(bags @ embeddings @ output + bias)[
            np.arange(5), labels
        ]
        return -np.log(label_probs).sum()

    hidden_grad, *output_grads = subword_bags.gradients(bags, labels, weights)
    directional_derivative = sum(
        np.sum(a * b) for a, b in zip([bags.T @ hidden_grad, *output_grads], directions)
    )
    assert directional_derivative == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5
    )
