import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm.repeats import (
    find_documents_sharing_passages,
    remove_repeated_substrings,
)
from shelflens.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)


def brute_force_substring_dedup(texts, window):
    """Yield the retained bytes and the removed (start, length) spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                removed_mask[offset : offset + window] = True
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        yield np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), [
            (span[0], len(span)) for span in spans
        ]


def find_overlapping_texts(texts, n_words):
    """Return the indices of texts that share `n_words` consecutive words with another text."""
    ngram_sets = [
        set(zip(*[split_words(text)[offset:] for offset in range(n_words)]))
        for text in texts
    ]
    doc_freqs = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return {
        doc_id
        for doc_id, ngrams in enumerate(ngram_sets)
        if any(doc_freqs[ngram] > 1 for ngram in ngrams)
    }


@settings(max_examples=300, deadline=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert list(suffix_array) == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    predecessors, lcp = compute_permuted_lcp(
        np.frombuffer(data, np.uint8), suffix_array
    )
    assert list(lcp) == [
        len(os.path.commonprefix([data[offset:], data[predecessor:]]))
        for offset, predecessor in enumerate(predecessors)
    ]


def test_suffix_array_handles_worst_case_recursion_on_fibonacci_word():
    previous, data = b"a", b"ab"
    while len(data) < 4000:
        previous, data = data, data + previous
    assert list(build_suffix_array(np.frombuffer(data, np.uint8))) == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(400, 1 << 20), (50, 1200)])
def test_substring_dedup_matches_brute_force(
    spark, unmerged_partitions, window, shard_bytes
):
    rng = random.Random(1)
    passage = generate_text(rng, 90)
    base = generate_text(rng, 600)
    window_text = "".join(rng.choices("abcdefgh", k=window))
    texts = [
        f"{generate_text(rng, rng.randrange(60))} {passage} {generate_text(rng, rng.randrange(60))}"
        for _ in range(60)
    ]
    texts += [
        base,
        base,
        *[apply_random_edits(rng, base, 6) for _ in range(6)],
        generate_text(rng, 80) * 2,
        generate_text(rng, 60_000) + base,
    ]
    texts += [
        f"<{window_text}>",
        window_text,
        f"[{window_text[1:]}]",
        window_text[: window // 2],
        window_text[window // 2 :],
    ]
    texts += [None, "", "short", "short", "z" * window, "y" * (window + 1), "é😀" * 900]
    actual = collect_by_doc_id(
        remove_repeated_substrings(
            with_clashing_columns(make_documents_df(spark, texts)), window, shard_bytes
        )
    )
    for doc_id, (retained_bytes, spans) in enumerate(
        brute_force_substring_dedup(texts, window)
    ):
        assert (actual[doc_id].kept, actual[doc_id].removed) == (retained_bytes, spans)
        assert actual[doc_id].n_bytes == len((texts[doc_id] or "").encode())


def test_duplicate_rows_count_as_repeats_regardless_of_id(spark):
    docs = documents(spark, [(1, "abcdef"), (1, "abcdef"), (1, "q"), (None, "xabcdy")])
    rows = remove_repeated_substrings(docs, window=4).collect()
    assert Counter((row.doc_id, row.kept) for row in rows) == {
        (1, b""): 2,
        (1, b"q"): 1,
        (None, b"xy"): 1,
    }


@pytest.mark.parametrize(("n_words", "shard_bytes"), [(51, 1 << 20), (9, 600)])
def test_shared_passages_match_brute_force(
    spark, unmerged_partitions, n_words, shard_bytes
):
    rng = random.Random(2)
    texts = [None, "", "short", "short", "loop " * 900]
    for length in [n_words - 1, n_words, n_words + 1, 3 * n_words] * 8:
        passage = generate_text(rng, length)
        for _ in range(rng.choice([1, 2, 9])):
            copies = [
                passage.replace(" ", rng.choice([" ", "\n", " \t"]))
            ] * rng.choice([1, 2])
            texts.append(
                " ".join(
                    f"{generate_text(rng, rng.randrange(60))} {copy}" for copy in copies
                )
            )
    texts += [
        f"{generate_text(rng, 20_000)} {texts[-1]}",
        *[" ".join(rng.choices("abc", k=30)) for _ in range(40)],
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    overlapping_df = find_documents_sharing_passages(
        docs.union(docs.limit(20)), n_words, shard_bytes
    )
    assert sorted(row.doc_id for row in overlapping_df.collect()) == sorted(
        find_overlapping_texts(texts, n_words)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_documents_sharing_passages(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
