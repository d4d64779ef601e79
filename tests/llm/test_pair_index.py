import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelflens.llm import queries
from shelflens.llm.bitmaps import MAX_DOCUMENTS, Bitmaps
from shelflens.llm.pair_index import build_pair_index
from shelflens.llm.token_alignment import Encoder, TokenizerPair
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9.'é😀中ж",
    *" \t\n\r\x00\x1c\u0085  　́",
    " ",
    " ",
    "  ",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def tokenizers():
    files = queries.BYTE_LEVEL_TOKENIZER_FILE, queries.VOCABULARY_FILE
    return TokenizerPair.from_files(
        *[os.path.join(os.environ["TOKENIZER_DIR"], name) for name in files]
    )


def reference_token_groups(tokenizers, texts):
    """Tokenize each text in full and yield its aligned token groups as (A ids, B ids)."""
    tokenizer_a = Tokenizer.from_str(tokenizers.byte_level)
    tokenizer_b = SentencePieceProcessor(model_proto=tokenizers.sentencepiece)
    tokenizer_a.encode_special_tokens = True
    remapped_bytes = [
        value for value in range(256) if not chr(value).isprintable() or value == 32
    ]

    def decode_a_token(token_id):
        return bytes(
            ord(char) if ord(char) < 256 else remapped_bytes[ord(char) - 256]
            for char in tokenizer_a.id_to_token(token_id)
        )

    def decode_b_token(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        ids = (
            (
                tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
                tokenizer_b.encode(text),
            )
            if text
            else ([], [])
        )
        token_bytes = list(map(decode_a_token, ids[0])), list(
            map(decode_b_token, ids[1])
        )
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            yield []
            continue
        offset_maps = [
            {
                end: count
                for count, end in enumerate(accumulate(map(len, side), initial=0))
            }
            for side in token_bytes
        ]
        boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
        yield [
            [
                side_ids[offset_map[start] : offset_map[stop]]
                for side_ids, offset_map in zip(ids, offset_maps)
            ]
            for start, stop in zip(boundaries, boundaries[1:])
        ]


def brute_force_pair_index(tokenizers, texts):
    """Return each text's (n_a, n_b, n_groups, n_links, groups, n_best, count_sum) row and its link counts."""
    alignments = list(reference_token_groups(tokenizers, texts))
    links = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in alignments
    ]
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freqs = defaultdict(int)
    rows = []
    for (a_id, _), count in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], count)
    for groups, doc_links in zip(alignments, links):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(
            n
            for pair, n in doc_links.items()
            if doc_freqs[pair] == max_doc_freqs[pair[0]]
        )
        rows.append(
            (
                *token_counts,
                len(groups),
                doc_links.total(),
                serialized,
                n_best,
                sum(n * doc_freqs[p] for p, n in doc_links.items()),
            )
        )
    return rows, links


@pytest.mark.parametrize("segment_bytes", [16 << 20, 2_000])
def test_pair_index_matches_brute_force(
    spark, unmerged_partitions, tokenizers, segment_bytes
):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(80)) for _ in range(100)]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(1500)
    ]
    texts += [
        None,
        "",
        " ",
        "a ",
        " a",
        "a  b",
        "ba ▁ be",
        "same",
        "same",
        generate_text(rng, 60_000),
        "x" + "=" * 3000,
    ]
    expected_rows, links = brute_force_pair_index(tokenizers, texts)
    docs = with_clashing_columns(make_documents_df(spark, texts))
    index = build_pair_index(docs, tokenizers, segment_bytes=segment_bytes)
    assert sorted(index.scores().collect()) == [
        (doc_id, *row) for doc_id, row in enumerate(expected_rows)
    ]
    assert expected_rows[texts.index("ba ▁ be")] == (0, 0, 0, 0, "", 0, 0)

    totals = Counter()
    for doc_links in links:
        totals.update(doc_links)
    assert {
        (row.a_id, row.b_id): row.n_links for row in index.pairs.collect()
    } == totals
    ((top_pair, _),) = totals.most_common(1)
    assert set(collect_by_doc_id(index.documents_linking(*top_pair))) == {
        i for i, doc_links in enumerate(links) if top_pair in doc_links
    }


def test_token_alignments_query_matches_brute_force(spark, tiny_dir, tokenizers):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    actual = collect_by_doc_id(queries.token_alignments(spark, tiny_dir))
    for doc_id, (*counts, groups, n_best, count_sum) in zip(
        docs.doc_id, brute_force_pair_index(tokenizers, docs.text)[0]
    ):
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        assert actual[doc_id] == (doc_id, *counts, n_best, count_sum, digest)


def test_counts_rows_with_duplicate_null_or_extreme_ids(spark, tokenizers):
    docs = documents(
        spark, [(2**62, "the"), (2**62, "the"), (None, "the the"), (-1, None)]
    )
    scores = (
        build_pair_index(docs, tokenizers, details=[])
        .scores()
        .select("doc_id", "n_best", "count_sum")
    )
    assert Counter(scores.collect()) == {
        (2**62, 1, 3): 2,
        (None, 2, 6): 1,
        (-1, 0, 0): 1,
    }


@pytest.mark.parametrize("texts", [[], [None, ""], ["▁"]])
def test_handles_input_without_tokens(spark, tokenizers, texts):
    index = build_pair_index(make_documents_df(spark, texts), tokenizers)
    assert sorted(index.scores().collect()) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id in range(len(texts))
    ]


def test_bitmap_union_and_arrow_round_trip_preserve_counts():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 2 ** rng.integers(1, 45, (5, MAX_DOCUMENTS))) * (
        rng.random((5, MAX_DOCUMENTS)) < 0.1
    )
    counts[3] = 0
    index_chunks = [
        chunk.T for chunk in np.array_split(rng.permutation(np.argwhere(counts)), 7)
    ]
    merged = Bitmaps.union(
        [Bitmaps.of_counts(*chunk, counts[*chunk], 5) for chunk in index_chunks], 5
    )
    assert list(merged.popcounts()) == list(counts.sum(axis=1))
    assert list(merged.flattened().popcounts()) == list(
        np.count_nonzero(counts, axis=1)
    )
    restored, (*indices, weights) = (
        np.zeros_like(counts),
        Bitmaps.from_arrow(merged.to_arrow()).members(),
    )
    np.add.at(restored, tuple(indices), weights)
    assert np.array_equal(restored, counts)


def test_encoder_rejects_multi_word_tokens():
    with pytest.raises(ValueError):
        Encoder(list, pa.array([b" of", b" of the"]))
