"""Test transformer scoring against an independent reference encoder, and fine-tuning end to end."""

import json
import math
import re
import shutil
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers.models import WordPiece

from shelflens import cli
from shelflens.models.minibatches import Examples, predict
from shelflens.models.objectives import CrossEntropyWithMeanLoss
from shelflens.plans import inputs, marks
from shelflens.sources.tables import read_table
from shelflens.workspace import materialize
from tests.support import to_sorted_rows, write_tables

OBJECTIVE = CrossEntropyWithMeanLoss((1.0,) * 5)


def score_texts_unbatched(data_dir, max_length):
    """Load the weights from Parquet and return a reference scorer that runs one text and attention head at a time."""
    tensors = defaultdict(dict)
    for row in (
        pq.read_table(f"{data_dir}/transformer_weights.parquet")
        .sort_by("entry")
        .to_pylist()
    ):
        if row["model"] == "mark_transformer":
            tensors[row["tensor"]][row["entry"]] = np.array(row["vals"])
    matrices = {
        name: np.array(list(entries.values())) for name, entries in tensors.items()
    }
    tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(tensors["embedding"])},
        unk_token="[UNK]",
    )
    n_blocks, n_heads = (
        int(tensors["config"][name][0]) for name in ("blocks", "heads")
    )

    def linear(name, x):
        return x @ matrices[name][:, :-1].T + matrices[name][:, -1]

    def layer_norm(name, x):
        z = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(
            x.var(axis=1, keepdims=True) + 1e-12
        )
        return z * tensors[name]["gain"] + tensors[name]["shift"]

    def attention(query, key, value):
        exp_scores = np.exp(query @ key.T / math.sqrt(query.shape[1]))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True) @ value

    def score(text):
        subwords = [
            subword.value
            for word in re.findall("[а-яa-z0-9]+|[^ ]", text)
            for subword in tokenizer.tokenize(word)
        ]
        tokens = ["[CLS]", *subwords[: max_length - 2], "[SEP]"]
        x = np.array([tensors["embedding"][token] for token in tokens])
        x = layer_norm(
            "embedding_norm",
            x + matrices["position"][: len(x)] + tensors["segment"]["000"],
        )
        for b in range(n_blocks):
            qkv = [
                np.hsplit(linear(f"{b}.{name}", x), n_heads)
                for name in ("query", "key", "value")
            ]
            x = layer_norm(
                f"{b}.merge_norm",
                x + linear(f"{b}.merge", np.hstack(list(map(attention, *qkv)))),
            )
            u = linear(f"{b}.expand", x)
            x = layer_norm(
                f"{b}.reduce_norm",
                x
                + linear(
                    f"{b}.reduce", u * (1 + np.vectorize(math.erf)(u / 2**0.5)) / 2
                ),
            )
        logits = linear("output", np.tanh(linear("pooler", x[0])))
        return len(tokens), logits.argmax() + 1, logits.max()

    return score


@pytest.fixture(scope="module")
def reviews(spark, tiny_dir):
    return materialize(
        inputs.reviews(spark, tiny_dir).select(
            "review_id", "split", "mark", "text_norm"
        )
    )


@pytest.mark.parametrize("length", [96, 5])
def test_scores_match_reference_encoder(spark, tiny_dir, reviews, length):
    score = score_texts_unbatched(tiny_dir, length)
    actual = to_sorted_rows(
        marks.score_marks_transformer(spark, tiny_dir, length=length)
    )
    expected = [
        (review_id, mark, *score(text))
        for review_id, _, mark, text in to_sorted_rows(reviews)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), rel=0, abs=1e-10)
    assert max(n_tokens for _, _, n_tokens, _, _ in actual) == length


@pytest.mark.parametrize(
    "review_ids", [[1], [7], [1, 7, 8]], ids=["no val", "no train", "one of each"]
)
def test_fine_tuning_requires_train_and_val_rows(spark, tmp_path, tiny_dir, review_ids):
    data_dir = write_tables(
        tmp_path, reviews=[(n, n, "mugs", 5, None, "да", None) for n in review_ids]
    )
    for name in ("transformer_weights", "transformer_vocab"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    actual = to_sorted_rows(
        marks.finetune_mark_transformer(spark, data_dir).select("run_no", "review_id")
    )
    assert actual == [
        (run_no, n) for run_no in (1, 2) for n in review_ids if len(review_ids) > 1
    ]


def test_cli_imports_fine_tunes_and_scores(project, tiny_dir, tmp_path):
    table_paths = [
        f"{tiny_dir}/{name}.parquet"
        for name in ("transformer_weights", "transformer_vocab", "reviews")
    ]
    cli.import_transformer(
        project, *table_paths[:2], "base_encoder", str(tmp_path / "base")
    )
    cli.prepare_reviews(project, reviews=table_paths[2])
    assert (
        cli.finetune_transformer(project, str(tmp_path / "base"), [0.001], [12], [1])
        .first()
        .selected
    )
    scored = cli.score_with_transformer(project, table_paths[2]).toPandas()
    assert (
        scored.review_id.is_unique
        and scored.n_tokens.max() == 12
        and scored.pred_mark.between(1, 5).all()
    )


def test_predict_batches_by_length_and_preserves_input_order():
    batch_widths = []

    class TokenCountingNetwork:
        embedding_size = 1

        def forward(self, batch, ids, features):
            batch_widths.append(ids.shape[1])
            return ids.sum(axis=1, keepdims=True)

    lengths = np.tile([50, 2], 128)
    examples = Examples(
        np.ones(lengths.sum(), int), np.append(0, lengths.cumsum()), np.empty((256, 0))
    )
    assert np.array_equal(
        predict(TokenCountingNetwork(), {"embedding": np.zeros((2, 1))}, examples)[
            :, 0
        ],
        lengths,
    )
    assert batch_widths == [2, 50]
