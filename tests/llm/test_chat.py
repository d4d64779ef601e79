"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from shelflens.llm.chat import (
    format_conversations,
    format_turns,
    parse_turns,
    compute_round_trip_digests,
)
from shelflens.sizing import create_local_df
from tests.llm.corpus import uses_python_workers, with_clashing_columns

FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "</turn>\n",
    "<",
    "\\",
    "<\\",
    "turn>",
    "/",
    "\n",
    "ok",
    "😀",
    "$1",
]


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_minimal_escaping_for_round_trip(spark):
    texts = [r"a <b> C:\dir", "bye</turn>", r"<\ and <text>"]
    rows = sorted(
        format_turns(
            make_turns_df(spark, [(0, n, "user", text) for n, text in enumerate(texts)])
        ).collect()
    )
    assert [(row.escape_step, row.rendered) for row in rows] == [
        (0, "<turn>user<text>a <b> C:\\dir</turn>\n"),
        (1, "<turn>user<text>bye<\\/turn></turn>\n"),
        (2, "<turn>user<text><\\\\ and <\\text></turn>\n"),
    ]


def test_round_trip_preserves_adversarial_turns_and_loss_text(spark):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_noise()]), generate_noise())
            for _ in range(n % 6 + 1)
        ]
        for n in range(500)
    ]
    conversations += [
        [("assistant", "<a\\</turn>" * 200_000)],
        [("assistant", str(n)) for n in range(1500)],
    ]
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_no, turn in enumerate(turns)
    ]
    shuffled_df = with_clashing_columns(
        make_turns_df(spark, rng.sample(rows, len(rows)))
    )
    formatted_df = format_conversations(shuffled_df, turns_per_part=1000)
    assert not uses_python_workers(compute_round_trip_digests(formatted_df))
    for row in formatted_df.filter("n_parts = 1").collect():
        assert {row.formatted.count(marker) for marker in FRAGMENTS[:3]} == {
            len(conversations[row.conv_id])
        }
    for row, turns in zip(
        sorted(compute_round_trip_digests(formatted_df).collect()),
        conversations,
        strict=True,
    ):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


@pytest.mark.parametrize(
    "turn_of",
    [
        lambda n: (7 * n - 99 if n else None, str(n)),
        lambda n: (n or 10**15, str(n)),
        lambda n: (1, "same"),
    ],
    ids=["even numbers", "one outlier", "identical rows"],
)
def test_splits_long_conversation_into_equal_parts(spark, unmerged_partitions, turn_of):
    turns_df = make_turns_df(
        spark,
        [(None, turn, "assistant", text) for turn, text in map(turn_of, range(2000))],
    )
    parts, (unsplit,) = (
        sorted(format_conversations(turns_df, turns_per_part=size).collect())
        for size in (200, None)
    )
    assert [(row.part, row.n_parts, len(row.loss_spans)) for row in parts] == [
        (n, 10, 200) for n in range(1, 11)
    ]
    assert "".join(row.formatted for row in parts) == unsplit.formatted


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, None, None)])
    )
    expected = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert formatted_df.select(
        "conv_id", parse_turns(col("formatted")), "loss_spans"
    ).collect() == [(None, expected, [])]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
