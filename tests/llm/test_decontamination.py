"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelflens.llm.bm25 import Bm25Index
from shelflens.llm.decontamination import (
    LeakRule,
    decontaminate,
    split_question_answer,
    with_leaks,
)
from shelflens.sizing import create_local_df
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def make_items_df(spark, rows):
    return create_local_df(
        spark, rows, "item_id BIGINT, question STRING, answer STRING"
    )


@pytest.mark.parametrize("block_entries", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.95])
def test_block_max_wand_matches_brute_force_scoring(block_entries, threshold):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 120 for _ in range(150)]
    queries = [np.unique(rng.zipf(1.2, rng.integers(0, 200)) % 120) for _ in range(60)]
    idfs = rng.random(120) + 0.1
    expected = {}
    for entry_id, entry in enumerate(entries):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / 15)
        weights = {
            term: idfs[term] * tf * 2.2 / (tf + norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            if (
                score := sum(weights.get(term, 0) for term in terms)
                / sum(weights.values())
            ) >= threshold:
                expected[query_id, entry_id] = score

    index = Bm25Index(
        np.concatenate(entries),
        np.array([len(entry) for entry in entries]),
        idfs,
        15,
        block_entries,
    )
    batches = index.search(
        np.repeat(np.arange(60), list(map(len, queries))),
        np.concatenate(queries),
        threshold,
    )
    actual = {
        (query_id, entry_id): score
        for batch in batches
        for query_id, entry_id, score in zip(*batch)
    }
    assert expected and actual == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [500_000, 500])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_words):
    rng = random.Random(2)
    qa_pairs = [
        (generate_text(rng, rng.randint(15, 55)), generate_text(rng, 5))
        for _ in range(20)
    ] + [(generate_text(rng, 300), generate_text(rng, 90))]
    items = [
        *[(item_id, *pair) for item_id, pair in enumerate(qa_pairs)],
        (0, *qa_pairs[0]),
        (50, None, None),
        (51, "ba", ""),
    ]
    item_texts = [" ".join(pair) for pair in qa_pairs]
    question_words = qa_pairs[3][0].split()
    cases = [
        (
            f"{generate_text(rng, offset)} {item_texts[offset % 21]} {generate_text(rng, offset % 3 * 70)}",
            [offset % 21],
        )
        for offset in range(200)
    ]
    cases += [(generate_text(rng, 400), []) for _ in range(30)] + [
        (None, []),
        ("", []),
        ("ba", [51]),
        ("ba be", []),
    ]
    # With one word per line, one of the lines is an exact match for item 51.
    assert "ba" in item_texts[1].split()
    cases += [
        (item_texts[1].upper().replace(" ", " —\n"), [1, 51]),
        (item_texts[1].upper().replace(" ", " — "), [1]),
    ]
    cases += [
        (apply_random_edits(rng, item_texts[20], 25), [20]),
        (qa_pairs[2][0], [2]),
    ]
    cases += [(" ".join(reversed(question_words)), []), (qa_pairs[4][1], [])]
    cases += [
        (f"{item_texts[6]} {generate_text(rng, 100_000)} {item_texts[5]}", [5, 6])
    ]

    docs_df = with_clashing_columns(
        make_documents_df(spark, [text for text, _ in cases])
    )
    actual = collect_by_doc_id(
        with_leaks(
            docs_df, make_items_df(spark, items), LeakRule(index_words=index_words)
        )
    )
    assert [
        [leak.item_id for leak in actual[doc_id].leaks] for doc_id in range(len(cases))
    ] == [ids for _, ids in cases]
    assert tuple(actual[0].leaks[0]) == pytest.approx((0, 1, 1, 1))
    assert actual[cases.index((qa_pairs[2][0], [2]))].leaks[0][2:] == (1, 0)


def test_detects_short_question_without_its_long_answer(spark):
    rng = random.Random(3)
    items = [
        (item_id, generate_text(rng, 9), generate_text(rng, 50)) for item_id in range(5)
    ]
    actual = collect_by_doc_id(
        with_leaks(
            make_documents_df(spark, [f"{generate_text(rng, 90)} {items[2][1]}"]),
            make_items_df(spark, items),
        )
    )
    assert [tuple(leak) for leak in actual[0].leaks] == [pytest.approx((2, 1, 1, 0))]


def find_leaked_item_ids(spark, texts, items):
    rows_by_id = collect_by_doc_id(
        with_leaks(make_documents_df(spark, texts), make_items_df(spark, items))
    )
    return [
        [leak.item_id for leak in rows_by_id[doc_id].leaks]
        for doc_id in range(len(texts))
    ]


def test_detects_partial_overlap_with_long_item(spark):
    words = [f"w{i}" for i in range(300)]
    entry_with_gaps = [word if i % 10 else "gap" for i, word in enumerate(words[:60])]
    excerpts = [
        words[70:220],
        entry_with_gaps,
        words[115:128],
        words[115:127],
        words[115:124] + words[121:130],
    ]
    texts = [" ".join(excerpt) for excerpt in excerpts]
    assert find_leaked_item_ids(spark, texts, [(1, " ".join(words), "yes")]) == [
        [1],
        [1],
        [1],
        [],
        [],
    ]


def test_short_items_are_matched_against_whole_lines(spark):
    items = [
        (1, "Who rules Zembla?", "Nobody."),
        (2, "Who rules Zembla? Nobody.", None),
        (3, None, "Zembla"),
    ]
    cases = [
        ("Quiz\r\nWHO rules Zembla — nobody!\r\nEnd", [1, 2]),
        ("Who rules Zembla?\nNobody.", [1, 2]),
    ]
    cases += [
        ("So who rules Zembla? Nobody.", []),
        ("Who rules Zembla? Nobody knows.", []),
        ("a\nZembla\n", [3]),
    ]
    cases += [("Who rules Zembla?", []), ("Nobody.", []), (None, [])]
    assert find_leaked_item_ids(spark, [text for text, _ in cases], items) == [
        ids for _, ids in cases
    ]


def is_contaminated(text, question, answer):
    """Check one text against one item using a reference implementation of the default leak rule."""
    n_question = len(question.split())
    item_words = f"{question} {answer}".split()

    def find_shared_ngram_offsets(n):
        return [
            start
            for start in range(len(item_words) - n + 1)
            if f" {' '.join(item_words[start : start + n])} " in f" {text} "
        ]

    overlap_mask = np.isin(
        range(len(item_words)),
        [start + i for start in find_shared_ngram_offsets(3) for i in range(3)],
    )
    parts = [overlap_mask[:n_question], overlap_mask]
    entries = [
        entry
        for part in parts
        for entry in np.array_split(part[::-1], -(-len(part) // 64))
    ]
    return bool(find_shared_ngram_offsets(13)) or any(
        len(part) >= 8 and part.mean() >= 0.6 for part in parts + entries
    )


def compute_best_bm25_scores(texts, items):
    """For each text, yield each item's maximum normalized BM25 score across all passages, entries and snippets."""
    tokenized_items = [f"{question} {answer}".split() for _, question, answer in items]
    doc_freqs = Counter(term for words in tokenized_items for term in set(words))
    mean_length = sum(map(len, tokenized_items)) / sum(
        -(-len(words) // 64) for words in tokenized_items
    )

    def compute_normalized_weights(entry):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idfs = {
            term: math.log((len(items) + 1) / (doc_freqs[term] + 0.5)) for term in entry
        }
        weights = {
            term: idfs[term] * tf / (tf + norm) for term, tf in Counter(entry).items()
        }
        return {
            term: weight / sum(weights.values()) for term, weight in weights.items()
        }

    weights_by_item = []
    for (_, question, _), words in zip(items, tokenized_items):
        parts = [words, *[question.split()] * (len(question.split()) >= 8)]
        entries = [
            list(entry)
            for part in parts
            for entry in np.array_split(part[::-1], -(-len(part) // 64))
        ]
        snippets = [words[: start + 24][-24:] for start in range(0, len(words), 12)]
        weights_by_item.append(
            list(map(compute_normalized_weights, entries + snippets))
        )
    for words in map(str.split, texts):
        passages = [
            set(words[start : start + 128])
            for start in range(0, max(len(words) - 64, 1), 64)
        ]
        yield [
            max(
                sum(e[term] for term in e.keys() & p) for e in entries for p in passages
            )
            for entries in weights_by_item
        ]


def test_leak_search_matches_brute_force_scoring_and_verification(spark):
    rng, texts = random.Random(4), []
    sizes = [
        (n_question, n_answer)
        for n_question in (5, 8, 12, 40, 150)
        for n_answer in (0, 4, 50, 120)
    ]
    items = [
        (item_id, *[generate_text(rng, n) for n in size])
        for item_id, size in enumerate(sizes)
    ]
    for _, question, answer in items * 10:
        source_words, chunk_size = rng.choice(
            [question, answer, f"{question} {answer}"]
        ).split(), rng.choice([3, 5, 12, 20])
        chunks = [
            " ".join(source_words[start : start + chunk_size])
            for start in range(0, len(source_words), chunk_size)
            if rng.random() < 0.75
        ]
        texts.append(
            " ".join(
                f"{chunk} {generate_text(rng, rng.choice([1, 130]))}"
                for chunk in chunks
            )
        )
    expected = [
        [item_id for item_id, *qa_pair in items if is_contaminated(text, *qa_pair)]
        for text in texts
    ]

    def find_leaks(rule):
        rows_by_id = collect_by_doc_id(
            with_leaks(
                make_documents_df(spark, texts), make_items_df(spark, items), rule
            )
        )
        return [rows_by_id[doc_id].leaks for doc_id in range(len(texts))]

    assert any(expected) and not all(expected)
    assert [
        [leak.item_id for leak in doc_leaks]
        for doc_leaks in find_leaks(LeakRule(min_bm25=0))
    ] == expected
    scores = list(compute_best_bm25_scores(texts, items))
    for rule in LeakRule(), LeakRule(min_bm25=0.9):
        for actual_leaks, verified_ids, doc_scores in zip(
            find_leaks(rule), expected, scores
        ):
            expected_scores = {
                item_id: doc_scores[item_id]
                for item_id in verified_ids
                if doc_scores[item_id] >= rule.min_bm25
            }
            assert {leak.item_id: leak.bm25 for leak in actual_leaks} == pytest.approx(
                expected_scores
            )


def test_preserves_clean_rows_without_shuffle(spark):
    item = "one two three four five six seven eight nine"
    docs_df = with_clashing_columns(
        documents(spark, [(1, "clean"), (1, "clean"), (None, None), (2, item)])
    )
    clean_df = decontaminate(docs_df, make_items_df(spark, [(None, item, None)]))
    assert clean_df.collect() == docs_df.collect()[
        :3
    ] and "Exchange" not in get_physical_plan(clean_df)


def test_uses_last_sentence_of_multi_sentence_item_as_answer(spark):
    rows = enumerate(["Why? Say so. Because. ", "Only one.", "Two\nlines", None])
    actual = split_question_answer(
        create_local_df(spark, rows, "item_id BIGINT, text STRING")
    ).collect()
    assert [r[1:] for r in actual] == [
        ("Why? Say so. ", "Because."),
        ("Only one.", ""),
        ("Two\n", "lines"),
        ("", ""),
    ]


def test_handles_empty_inputs(spark):
    assert decontaminate(
        make_documents_df(spark, ["text"]), make_items_df(spark, [])
    ).collect() == [(0, "text")]
    assert (
        with_leaks(
            make_documents_df(spark, []),
            make_items_df(spark, [(1, "a b c d e f g h", "i")]),
        ).collect()
        == []
    )
