import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm.language_model import PieceModel, adapt, count_words, score_documents
from shelflens.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

PIECES = [" ", "a", "b", "ab", " a", "aba", "bab", " bab", *SYLLABLES]
MODEL = PieceModel.of(
    {piece.encode(): -1 - index / 4 for index, piece in enumerate(PIECES)}
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece_bytes in enumerate(MODEL.spellings):
        if piece_bytes and data.startswith(piece_bytes):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece_bytes) :])
            )


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def log10_probability(text):
    paths_by_token = [
        enumerate_segmentations(b" " + token) if token else [[0]]
        for token in tokens(text)
    ]
    return sum(
        math.log10(sum(math.exp(MODEL.log_probs[path].sum()) for path in paths))
        for paths in paths_by_token
    )


def test_expected_counts_match_brute_force_enumeration():
    word_counts = {"abab": 3, "bababa": 1, "ñeX": 2}
    expected = np.zeros(len(MODEL.spellings))
    for word, count in word_counts.items():
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = np.exp([MODEL.log_probs[path].sum() for path in paths])
        for path, prob in zip(paths, path_probs):
            np.add.at(expected, path, count * prob / path_probs.sum())
    lattice = Lattice(pa.array(list(word_counts)), PieceTrie.of(MODEL.spellings))
    assert lattice.expected_counts(
        MODEL.log_probs, np.array(list(word_counts.values()))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("n_frequent", [0, 2, 1000])
def test_scores_match_reference_implementation(spark, unmerged_partitions, n_frequent):
    train_texts = ["abab AB ab\nba", " É\tab  ", None, "", "ab\u00a0ba </s>"]
    texts = [*train_texts, "unseen bababa é", "\x0b"]
    counts = Counter(token for text in train_texts for token in tokens(text))
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    actual = collect_by_doc_id(
        score_documents(
            docs_df,
            MODEL,
            count_words(make_documents_df(spark, train_texts)),
            n_frequent,
        )
    )
    for doc_id, text in enumerate(texts):
        token_freqs = [counts[token] for token in tokens(text)]
        baseline_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_freqs
        )
        expected = (
            doc_id,
            len(token_freqs),
            np.count_nonzero(token_freqs),
            counts.total(),
            baseline_score,
            log10_probability(text),
        )
        assert tuple(actual[doc_id]) == pytest.approx(expected)


def test_adaptation_increases_likelihood_of_held_out_text_but_not_reversed_text(spark):
    rng = random.Random(1)
    counts_df = count_words(
        make_documents_df(spark, [generate_text(rng, 80) for _ in range(100)])
    )
    text = generate_text(rng, 200)
    adapted_model = adapt(MODEL, counts_df)
    held_out_df = make_documents_df(spark, [text, text[::-1]])
    before, after = (
        collect_by_doc_id(score_documents(held_out_df, model, counts_df))
        for model in (MODEL, adapted_model)
    )
    assert after[0].score > before[0].score > before[1].score > after[1].score
    assert np.exp(adapted_model.log_probs).sum() == pytest.approx(1)


def test_handles_long_words_long_texts_and_duplicate_rows(spark):
    docs_df = documents(
        spark, [(1, "ab " * 300_000), (2, "q" * 20_000), (None, "zz"), (None, "zz")]
    )
    rows = score_documents(docs_df, MODEL, count_words(docs_df), n_frequent=1).collect()
    actual = {row.doc_id: row for row in rows}
    eos_log_prob = log10_probability("")
    assert len(rows) == 4 and len(set(rows)) == 3 and actual[None].n_known == 2
    assert actual[1].score == pytest.approx(
        300_000 * (log10_probability("ab") - eos_log_prob) + eos_log_prob
    )
    assert actual[2].score == pytest.approx(
        19_999 * log10_probability("qq") - 19_998 * log10_probability("q")
    )


def test_handles_empty_inputs(spark):
    counts_df = count_words(make_documents_df(spark, []))
    assert adapt(MODEL, counts_df).log_probs == pytest.approx(MODEL.log_probs)
    assert (
        score_documents(make_documents_df(spark, []), MODEL, counts_df).collect() == []
    )
    assert score_documents(make_documents_df(spark, ["ab"]), MODEL, counts_df).first()[
        :5
    ] == (0, 2, 0, 0, 0.0)
