import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from shelflens.llm import line_dedup
from shelflens.llm.line_dedup import dedup_lines
from shelflens.llm.set_join import N_COUNTERS
from shelflens.sizing import create_local_df
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
    words,
)


def brute_force_line_dedup(texts, threshold):
    """For each text, yield the indices of lines whose Jaccard similarity to any earlier line meets ``threshold``."""
    seen_token_sets, (numerator, denominator) = (
        [],
        Fraction(str(threshold)).as_integer_ratio(),
    )
    for text in texts:
        removed_lines = []
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := set(split_words(line.lower())):
                overlaps = (
                    (len(tokens & other), len(tokens) + len(other))
                    for other in seen_token_sets
                )
                if any(
                    n_shared * denominator >= (n_total - n_shared) * numerator
                    for n_shared, n_total in overlaps
                ):
                    removed_lines.append(line_no)
                seen_token_sets.append(tokens)
        yield removed_lines


@pytest.mark.parametrize(
    ("threshold", "block_postings"), [(0.8, 2000), (0.8, 7), (0.45, 40), (1.0, 2000)]
)
def test_dedup_matches_brute_force_comparison(
    spark, unmerged_partitions, threshold, block_postings
):
    rng = random.Random(1)
    lines = [" ".join(words(rng, rng.randint(1, 9), longest=1)) for _ in range(400)] + [
        "",
        " \t",
        "\r",
    ] * 10
    for length in (5, 12, 40, 70, 80, 150, 170, 600):
        base_line = generate_text(rng, length)
        for _ in range(50):
            edited_words = apply_random_edits(
                rng, base_line, rng.randrange(length // 5 + 1)
            ).split(" ")
            lines.append(
                " ".join(rng.sample(edited_words, rng.randint(length * 3 // 4, length)))
            )
    long_line = generate_text(rng, 40_000)
    lines += [long_line, apply_random_edits(rng, long_line, 300), lines[-1].upper()]
    rng.shuffle(lines)
    texts = [
        None,
        "",
        *["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)],
    ]

    actual = collect_by_doc_id(
        dedup_lines(
            with_clashing_columns(make_documents_df(spark, texts)),
            threshold,
            block_postings,
        )
    )
    assert [actual[doc_id].removed_lines for doc_id in range(len(texts))] == list(
        brute_force_line_dedup(texts, threshold)
    )
    assert (actual[0].text, actual[0].n_lines, actual[0].kept) == (None, 0, "mine")
    for doc_id, text in enumerate(texts[1:], 1):
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in actual[doc_id].removed_lines
        ]
        assert actual[doc_id].text == "\n".join(retained_lines)


@pytest.mark.parametrize(
    ("max_split_lists", "expected"), [(100, [1, 1, 3, 25]), (1, [1, 1, 1, 7])]
)
def test_splits_only_long_posting_lists_when_counters_saturate(
    spark, monkeypatch, max_split_lists, expected
):
    monkeypatch.setattr(line_dedup, "_MAX_SPLIT_LISTS", max_split_lists)
    prefixes = [(np.int32([-7, 100 + i, *[5] * (i < 6)]).tobytes(),) for i in range(50)]
    saturated_counters = np.full(N_COUNTERS, 200, np.uint8)
    get_block_counts = line_dedup._estimate_block_counts(
        create_local_df(spark, prefixes, "prefix BINARY"),
        saturated_counters,
        block_size=2,
    )
    assert list(get_block_counts(np.int32([100, 149, 5, -7]))) == expected


def test_threshold_is_inclusive_and_removed_lines_remain_match_candidates(spark):
    texts = ["a b c d", "a b c d e\nx y z", "a b c d e f\nx y z w"]
    rows = sorted(dedup_lines(make_documents_df(spark, texts)).collect())
    assert [row.text for row in rows] == ["a b c d", "x y z", "x y z w"]


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    rows = dedup_lines(
        documents(spark, [(1, "a\nb"), (1, "a\nb"), (None, "a")])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == {
        (1, "b"): 2,
        (None, "a"): 1,
    }


def test_preserves_rows_with_same_id_and_different_text(spark):
    docs_df = documents(spark, [(0, "a b c d e"), (1, "x\ny\na b c d"), (1, "z")])
    assert sorted(row.text for row in dedup_lines(docs_df).collect()) == [
        "a b c d e",
        "x\ny",
        "z",
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
