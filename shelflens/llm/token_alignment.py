"""Per-batch token alignment between a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B).

Token boundaries shared by both tokenizers split a text into *groups*, and every A token is *linked* to every B token
in its group. Neither tokenizer produces a token that spans a word and the following space, so texts are split at
those spaces and each distinct word in a batch is encoded and aligned only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelflens.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    elements_of,
    sum_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sum_by_key,
    slice_by_bytes,
)

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The pattern that the byte-level pre-tokenizer uses to split text before applying merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The end of the Latin, Greek and Cyrillic blocks. Beyond it, libraries differ on which characters are letters.
_MAX_TIKTOKEN_SAFE_CHAR = "\u04ff"
# Matches a space after a visible ASCII character or a two-byte letter, neither of which can be whitespace.
_WORD_BREAK = re.compile(rb"(?:[\x21-\x7E]|[\xC3-\xDF].) ")


@dataclass(frozen=True)
class Encoder:
    """``encode`` returns the token ids of each space-prefixed word, and ``spellings`` maps each id to its bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array

    def __post_init__(self) -> None:
        if any(map(_WORD_BREAK.search, self.spellings.to_pylist())):
            raise ValueError(
                "Vocabularies with tokens that span several words are not supported."
            )

    def tokens(self, words: pa.Array) -> pa.ListArray:
        ids = self.encode(
            words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int64),
            lengths_to_offsets(list(map(len, ids))),
        )

    def spells(self, tokens: pa.ListArray, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that round-trip: their tokens decode to exactly the space-prefixed word."""
        decoded = pc.binary_join(
            to_list_array(self.spellings.take(tokens.flatten()), tokens.offsets), b""
        )
        return pc.equal(
            decoded, pc.binary_join_element_wise(b"", words, b" ")
        ).to_numpy(zero_copy_only=False)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(
            pc.binary_length(self.spellings).to_numpy()[ids], dtype=np.int64
        )


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, so that executors do not need local copies."""

    byte_level: str
    sentencepiece: bytes

    @classmethod
    def from_files(cls, byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    def encoders(self) -> tuple[Encoder, Encoder]:
        """Build both encoders. Neither adds special tokens, and both treat special-token strings as plain text."""
        return _build_byte_level_encoder(self.byte_level), _build_sentencepiece_encoder(
            self.sentencepiece
        )


def _build_byte_level_encoder(tokenizer_json: str) -> Encoder:
    """Build encoder A, using tiktoken wherever it is guaranteed to match, as it is several times faster on single words."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
    )
    vocab = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in vocab
    ]

    def encode_with_hf(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    encode_fast = encode_with_hf
    if _is_rank_ordered_bpe(json.loads(tokenizer.to_str())):
        ranks = {token: token_id for token_id, token in enumerate(token_bytes)}
        encode_fast = tiktoken.Encoding(
            "A",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

    def encode(word: str) -> list[int]:
        return (
            encode_fast
            if word.isascii() or max(word) <= _MAX_TIKTOKEN_SAFE_CHAR
            else encode_with_hf
        )(" " + word)

    return Encoder(lambda words: list(map(encode, words)), pa.array(token_bytes))


def _is_rank_ordered_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not config["normalizer"]
    )
    merge_ids = [
        model["vocab"].get("".join(pair), -1) for pair in model.get("merges", [])
    ]
    in_merge_order = (
        merge_ids == list(range(256, 256 + len(merge_ids))) and len(merge_ids) > 0
    )
    return (
        is_plain_byte_level
        and in_merge_order
        and all(token["special"] for token in config["added_tokens"])
    )


def _build_sentencepiece_encoder(model_proto: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=model_proto)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    token_bytes = pa.array(
        map(id_to_bytes, range(processor.get_piece_size())), pa.binary()
    )
    return Encoder(lambda words: processor.encode(words, num_threads=1), token_bytes)


class Alignment:
    """The token alignment of a batch of texts. A text that fails to round-trip through either tokenizer has no tokens.

    ``pairs`` holds the distinct linked id pairs, packed as ``a << 32 | b`` and sorted.
    """

    def __init__(self, texts: pa.Array, encoders: tuple[Encoder, Encoder]) -> None:
        occurrences, offsets = _split_into_words(texts)
        words = occurrences.dictionary
        self._words = occurrences.indices.to_numpy()
        chunks = [
            _align_words(words[rows], encoders)
            for rows in [slice(0), *slice_by_bytes(words)]
        ]
        is_lossless = np.concatenate([mask for mask, _ in chunks])
        aligned = pa.concat_batches([batch for _, batch in chunks])
        is_valid_text = sum_lists(~is_lossless[self._words], offsets) == 0
        self._words = (np.cumsum(is_lossless) - 1)[
            self._words[np.repeat(is_valid_text, np.diff(offsets))]
        ]
        self._offsets = lengths_to_offsets(np.diff(offsets) * is_valid_text)

        self._sizes = {name: aligned[name].to_numpy() for name in SIZE_COLUMNS}
        self._notation = aligned["groups"]
        (pairs, self._link_offsets), (self._link_counts, _) = map(
            elements_of, (aligned["pairs"], aligned["counts"])
        )
        self.pairs = np.sort(pc.unique(pairs))
        self._link_pairs = (
            pc.index_in(pairs, pa.array(self.pairs)).to_numpy().astype(np.int64)
        )

    def describe(self, texts: slice) -> dict[str, np.ndarray | pa.Array]:
        """Return each selected text's token, group and link counts, and its groups formatted as ``a1,a2|b1;a3|b2,b3``."""
        words, offsets = self._words_of(texts)
        sizes = {
            name: sum_lists(word_sizes[words], offsets)
            for name, word_sizes in self._sizes.items()
        }
        return {
            **sizes,
            "groups": pc.binary_join(
                to_list_array(self._notation.take(words), offsets), ";"
            ),
        }

    def links(self, texts: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (index into ``pairs``, text index) in the selected texts, with its link count."""
        words, offsets = self._words_of(texts)
        word_text_keys, word_counts = np.unique(
            words << 32 | (lengths_to_parent_indices(np.diff(offsets)) + texts.start),
            return_counts=True,
        )
        starts = self._link_offsets[word_text_keys >> 32]
        lengths = self._link_offsets[(word_text_keys >> 32) + 1] - starts
        link_indices = concat_ranges(starts, lengths)
        keys = self._link_pairs[link_indices] << 32 | np.repeat(
            word_text_keys & 0xFFFFFFFF, lengths
        )
        keys, counts = sum_by_key(
            keys, self._link_counts[link_indices] * np.repeat(word_counts, lengths)
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts

    def _words_of(self, texts: slice) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._offsets[texts.start : texts.stop + 1]
        return self._words[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at each ``_WORD_BREAK`` except at the end of a text. All other whitespace is kept in the words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_break = np.zeros(len(data), bool)
    is_break[1:] = (data[:-1] >= 0x21) & (data[:-1] <= 0x7E)
    is_break[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_break &= data == ord(" ")
    non_empty = np.flatnonzero(np.diff(text_offsets))
    is_break[text_offsets[non_empty]] = is_break[text_offsets[non_empty + 1] - 1] = (
        False
    )

    break_positions = np.flatnonzero(is_break)
    text_offsets = text_offsets - np.searchsorted(break_positions, text_offsets)
    starts = np.sort(
        np.concatenate(
            [break_positions - np.arange(len(break_positions)), text_offsets[non_empty]]
        )
    )
    words = to_binary_array(data[~is_break], np.append(starts, text_offsets[-1]))
    return words.dictionary_encode(), np.searchsorted(starts, text_offsets)


def _align_words(
    words: pa.Array, encoders: tuple[Encoder, Encoder]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a mask of the words that round-trip through both tokenizers, and their sizes, groups, pairs and link counts."""
    tokens = [encoder.tokens(words) for encoder in encoders]
    is_lossless = np.logical_and(
        *[
            encoder.spells(word_tokens, words)
            for encoder, word_tokens in zip(encoders, tokens)
        ]
    )
    ids, (a_offsets, b_offsets) = zip(
        *[elements_of(word_tokens.filter(is_lossless)) for word_tokens in tokens]
    )
    ends = [encoder.ends(token_ids) for encoder, token_ids in zip(encoders, ids)]
    shared_ends = np.intersect1d(*ends, assume_unique=True)
    groups = [np.searchsorted(shared_ends, token_ends) for token_ends in ends]
    group_offsets = np.append(groups[0], len(shared_ends))[a_offsets]
    pairs, counts, group_pair_offsets = _count_links(ids, groups, len(shared_ends))
    offsets = group_pair_offsets[group_offsets]

    sizes = (
        np.diff(a_offsets),
        np.diff(b_offsets),
        np.diff(group_offsets),
        sum_lists(counts, offsets),
    )
    columns = (
        *sizes,
        _notation(ids, groups, a_offsets + b_offsets),
        to_list_array(pairs, offsets),
        to_list_array(counts, offsets),
    )
    return is_lossless, pa.record_batch(
        list(columns), [*SIZE_COLUMNS, "groups", "pairs", "counts"]
    )


def _notation(
    ids: list[np.ndarray], groups: list[np.ndarray], word_offsets: np.ndarray
) -> pa.Array:
    """Format each word's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
    sort_keys = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
    order = sort_keys.argsort(kind="stable")
    sort_keys = sort_keys[order]
    token_ids = np.concatenate(ids)[order]
    separator_indices = np.where(
        np.diff(sort_keys, prepend=-1) == 0, 1, 2 + sort_keys % 2
    )
    separator_indices[word_offsets[:-1]] = 0
    formatted = pc.binary_join_element_wise(
        pa.array(["", ",", ";", "|"]).take(separator_indices),
        pc.cast(token_ids, pa.string()),
        "",
    )
    return pc.binary_join(to_list_array(formatted, word_offsets), "")


def _count_links(
    ids: list[np.ndarray], groups: list[np.ndarray], n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct id pairs, their link counts, and the offset of each group's first pair.

    A repeated character can produce a group with thousands of tokens, so ids are aggregated before the cross product.
    """
    (a, a_counts), (b, b_counts) = (
        np.unique(group_ids << 32 | token_ids, return_counts=True)
        for group_ids, token_ids in zip(groups, ids)
    )
    a_sizes, b_sizes = (np.bincount(keys >> 32, minlength=n_groups) for keys in (a, b))
    left = lengths_to_parent_indices(b_sizes[a >> 32])
    right = concat_ranges(lengths_to_offsets(b_sizes)[a >> 32], b_sizes[a >> 32])
    return (
        a[left] << 32 | b[right] & 0xFFFFFFFF,
        a_counts[left] * b_counts[right],
        lengths_to_offsets(a_sizes * b_sizes),
    )
