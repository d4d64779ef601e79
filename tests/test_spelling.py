"""Tests that tokenising distinct words and joining the results back yields the same ids as tokenising full texts."""

import json
import random

import pytest
from tokenizers import Tokenizer

from shelflens.functions.text import WHITESPACE
from shelflens.operators import subwords
from shelflens.sizing import create_local_df
from tests.support import to_sorted_rows


def make_texts_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "place INT, text_norm STRING")


@pytest.mark.parametrize("add_prefix_space", [False, True], ids=["by word", "by text"])
def test_byte_level_token_ids_match_full_text_encoding(
    spark, tmp_path, add_prefix_space
):
    with open(
        subwords.get_default_tokenizer_path().removeprefix("file:")
    ) as config_file:
        config = json.load(config_file)
    config["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
    assert subwords._respects_word_boundaries(config) != add_prefix_space
    (tokenizer_path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    rng = random.Random(1)
    tokenizer.encode_special_tokens = True

    fragments = [
        *WHITESPACE,
        *"      \n\n'\u180e\u200b1.😀",
        "'s",
        "the",
        "товар",
        "ё",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
    ]
    result_df = subwords.with_subwords(
        make_texts_df(spark, texts), "ids", "text_norm", str(tokenizer_path)
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids for _, _, token_ids in to_sorted_rows(result_df)] == expected
