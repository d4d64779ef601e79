import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shelflens.llm.periodic_runs import find_periodic_runs
from shelflens.llm.queries import summarize_periodic_runs
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def brute_force_periodic_runs(text, min_length=6, min_repeats=4):
    """Check every period at every position and return the periodic runs and the collapsed text."""
    words, periods = split_words(text), {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(min_length, min_repeats * period):
                periods.setdefault((start, stop + period - start), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def report(text):
    runs, collapsed = brute_force_periodic_runs(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = [
        hashlib.sha256(content.encode()).hexdigest()
        for content in (serialized_runs, collapsed)
    ]
    return (
        len(runs),
        *([*top_run, 1000 * top_run[1] // top_run[2]] if top_run else [None] * 4),
        *digests,
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1)
    return (
        rng.choices("abc", k=rng.randrange(3))
        + (pattern * 7)[: rng.randint(len(pattern), 6 * len(pattern))]
    )


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (1, 3)])
def test_periodic_runs_match_brute_force(spark, min_length, min_repeats):
    rng = random.Random(1)
    previous = "a"
    fibonacci = "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(1, 4))) for _ in range(400)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(200)]
    texts += [
        " ".join([generate_text(rng, period)] * 4)
        for period in (1, 2, 3, 15, 16, 17, 63, 64, 65, 500)
    ]
    texts += [
        " ".join(fibonacci),
        None,
        "",
        " \t\n",
        "x x x",
        "x x x",
        "é\té\né\ré\x0bé\x0cé",
        "a A a A a a a a a",
    ]
    actual = collect_by_doc_id(
        find_periodic_runs(
            with_clashing_columns(make_documents_df(spark, texts)),
            min_length,
            min_repeats,
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.runs, row.collapsed) == brute_force_periodic_runs(
            text, min_length, min_repeats
        )
        assert (row.n_words, row.n_words - row.n_dropped) == (
            len(split_words(text)),
            len(split_words(row.collapsed)),
        )


def test_scans_very_long_texts_without_truncation(spark):
    distinct_words = " ".join(map(str, range(50_000)))
    actual = collect_by_doc_id(
        find_periodic_runs(
            make_documents_df(
                spark,
                ["ba " * 300_000, f"start {f'{distinct_words} ' * 4}0 1 {'ko ' * 6}"],
            )
        )
    )
    assert (actual[0].runs, actual[0].collapsed) == ([(0, 300_000, 1)], "ba")
    assert (actual[1].runs, actual[1].collapsed) == (
        [(1, 200_002, 50_000), (200_003, 6, 1)],
        f"start {distinct_words} ko",
    )


def test_summary_reports_earliest_run_with_most_repeats(spark):
    texts = ["a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a", "no run", None]
    assert sorted(
        summarize_periodic_runs(make_documents_df(spark, texts)).collect()
    ) == [(doc_id, *report(text)) for doc_id, text in enumerate(texts)]
    assert [report(text)[:5] for text in texts[:3]] == [
        (2, 0, 12, 2, 6000),
        (2, 6, 13, 2, 6500),
        (0, *[None] * 4),
    ]


def test_returns_one_result_per_row_without_shuffle(spark):
    runs_df = find_periodic_runs(
        documents(spark, [(1, "a " * 6), (1, "a " * 6), (1, "b"), (None, None)])
    )
    assert runs_df.select("doc_id", "collapsed").collect() == [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, ""),
    ]
    assert (
        "Exchange" not in get_physical_plan(runs_df)
        and find_periodic_runs(make_documents_df(spark, [])).collect() == []
    )


def test_rejects_min_repeats_of_two(spark):
    with pytest.raises(ValueError):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=2)
