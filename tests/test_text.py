import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, size
from tokenizers import Tokenizer

from shelflens.functions import text
from shelflens.operators import dictionaries, subwords, terms
from shelflens.operators.cleaning import clean_reviews
from shelflens.plans import inputs
from shelflens.plans import text as queries
from shelflens.sizing import create_local_df
from tests import awkward
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    make_table_df,
    compute_integer_quantiles,
)


def evaluate(spark, texts, expression):
    df = create_local_df(spark, enumerate(texts), "place INT, text STRING")
    return [value for _, value in to_sorted_rows(df.select("place", expression))]


def make_normalized_reviews_df(spark, *texts):
    return create_local_df(
        spark,
        [(index, 5, value) for index, value in enumerate(texts)],
        "review_id BIGINT, mark INT, text_norm STRING",
    )


def test_normalization_examples(spark):
    cases = {
        "ВСЁ   Отлично!!! 😀": "все отлично!",
        "см. https://x.ru/a?b=1 тут": "см. тут",
        "что?!?!": "что?!?!",
        "!😀!": "! !",
        "Café №5": "caf 5",
        "www. и http:// да": "www. и http:// да",
        "😀😀": "",
        None: None,
    }
    assert evaluate(spark, cases, text.normalize_text("text")) == list(cases.values())


def test_normalization_matches_reference_implementation(spark):
    def normalize_reference(raw):
        chars = []
        for token in raw.lower().replace("ё", "е").split():
            url_starts = [
                token.find(prefix)
                for prefix in ("http://", "https://", "www.")
                if prefix in token[:-1]
            ]
            for character in token[: min(url_starts, default=len(token))] + " ":
                if not (character in ".,!?:;" and chars[-1:] == [character]):
                    chars.append(
                        character
                        if re.fullmatch(r"[а-яa-z0-9.,!?():;%+/-]", character)
                        else " "
                    )
        return " ".join("".join(chars).split())

    fragments = [
        *"аЯЁhW7.!)- ",
        " ",
        " ",
        "\n",
        " ",
        "́",
        "😀",
        "é",
        "http://",
        "HTTPS://",
        "www.",
        "K",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)
    ] + ["😀 " * 50_000 + "да"]
    expected = [normalize_reference(raw) for raw in texts]
    assert evaluate(spark, texts, text.normalize_text("text")) == expected
    assert evaluate(spark, texts, text.is_nonempty_after_normalization("text")) == [
        bool(result) for result in expected
    ]


def test_normalization_alphabet_is_configurable(spark):
    assert evaluate(
        spark, ["Café да"], text.normalize_text("text", letters="a-zé")
    ) == ["café"]


def test_strip_removes_unicode_whitespace(spark):
    assert evaluate(spark, [" \t a b　\n", "​a", " "], text.strip("text")) == [
        "a b",
        "​a",
        "",
    ]


def test_empty_text_has_no_words_and_no_tokens(spark):
    counts = array(
        text.word_count("text"),
        size(text.space_tokens("text")),
        size(text.bigrams(text.word_tokens("text"))),
    )
    assert evaluate(spark, ["", "да , нет"], counts) == [[0, 0, 0], [3, 3, 1]]


def test_lemmatize_matches_with_joined_and_broadcast_dictionary(spark):
    reviews = clean_reviews(
        make_table_df(
            spark,
            "reviews",
            [*awkward.REVIEWS, (1000, 1, "mugs", 5, None, "123 !", None)],
        )
    )
    lemmas = make_table_df(spark, "lemmas", awkward.LEMMAS)
    assert_same_rows(
        dictionaries.lemmatize(reviews, lemmas, max_broadcast=1),
        dictionaries.lemmatize(reviews, lemmas),
    )


def test_sequences_are_truncated_or_padded(spark):
    encoded = dictionaries.encode_sequences(
        make_normalized_reviews_df(spark, "aa zz", "aa aa aa aa zz"),
        ["<pad>", "<unk>", "aa"],
        length=4,
    )
    assert to_sorted_rows(encoded.select("review_id", "token_ids")) == [
        (0, [2, 1, 0, 0]),
        (1, [2, 2, 2, 2]),
    ]


def test_vocabulary_keeps_most_frequent_tokens_and_breaks_ties_by_token(spark):
    vocabulary = dictionaries.build_word_vocabulary(
        make_normalized_reviews_df(spark, "я я b", "a c"), size=5
    )
    assert dictionaries.fetch_vocabulary_tokens(vocabulary) == [
        "<pad>",
        "<unk>",
        "я",
        "a",
        "b",
    ]


def test_tfidf_weights_match_hand_computed_values(spark):
    reviews = make_normalized_reviews_df(spark, "aa bb", "aa")
    unigrams = terms.build_tfidf_vocabulary(reviews, min_docs=1).filter(
        "term NOT LIKE '% %'"
    )
    weights = terms.compute_tfidf_weights(reviews, terms.fetch_vocabulary(unigrams))
    weights = weights.select("review_id", "term", F.round("weight", 6))
    assert to_sorted_rows(weights) == [
        (0, "aa", 0.579739),
        (0, "bb", 0.814802),
        (1, "aa", 1.0),
    ]


def test_stop_words_are_removed_before_building_bigrams(spark):
    assert terms.with_terms(
        make_normalized_reviews_df(spark, "aa не bb aa"), ["не"]
    ).first().terms == [
        "aa",
        "bb",
        "aa",
        "aa bb",
        "bb aa",
    ]


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(
        subwords.get_default_tokenizer_path().removeprefix("file:")
    )
    loaded.encode_special_tokens = True
    return loaded


def test_subwords_decode_to_original_text(spark, awkward_dir, tokenizer):
    texts = dict(
        to_sorted_rows(
            inputs.reviews(spark, awkward_dir).select("review_id", "text_norm")
        )
    )
    encoded = to_sorted_rows(queries.subword_encode(spark, awkward_dir, length=24))
    assert {n <= 24 for _, n, _, _ in encoded} == {True, False} and len(encoded) == len(
        texts
    )
    for review_id, n, ids, mask in encoded:
        full_ids = tokenizer.encode(texts[review_id], add_special_tokens=False).ids
        assert (n, ids, mask) == (
            len(full_ids),
            (full_ids + [50256] * 24)[:24],
            ([1] * n + [0] * 24)[:24],
        )
        assert n > 24 or tokenizer.decode(ids[:n]) == texts[review_id]


def test_special_token_strings_are_encoded_as_plain_text(spark):
    (ids,) = evaluate(
        spark,
        ["<|endoftext|>"],
        subwords.subword_ids(spark, "text", subwords.get_default_tokenizer_path()),
    )
    assert len(ids) > 1


def test_subword_length_quantiles(spark, tiny_dir, tokenizer):
    texts = [
        raw for (raw,) in to_sorted_rows(inputs.reviews(spark, tiny_dir).select("text"))
    ]
    lengths = [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = (
        len(lengths),
        *compute_integer_quantiles(lengths),
        sum(length > 96 for length in lengths),
    )
    assert to_sorted_rows(queries.subword_length_quantiles(spark, tiny_dir)) == [
        expected
    ]
