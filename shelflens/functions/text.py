"""Review text normalization and tokenizers for aspect tagging and modeling.

The tokenizers intentionally use different rules. All of them expect normalized text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    trim,
    when,
    zip_with,
)

# Characters allowed in normalized text, as regex character ranges.
LETTERS = "а-яa-z"
PUNCTUATION = r".,!?():;%+\-/"
WORD_CHARACTER = f"[{LETTERS}0-9]"

# Match a URL up to the next whitespace, and a run of the same punctuation character.
URL_PATTERN = r"(?:https?://|www\.)[^\s\x1c-\x1f]+"
REPEATED_PUNCTUATION_PATTERN = r"([.,!?:;])\1+"

# All Unicode whitespace characters; the highest is U+3000. Spark's trim only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str, letters: str = LETTERS) -> Column:
    """Lowercase, map ё to е, replace URLs and disallowed characters with one space, collapse repeated punctuation."""
    folded = replace(lower(text), lit("ё"), lit("е"))
    # The lookahead is only an optimization: it skips single spaces between words, which would be most of the matches.
    noise_pattern = (
        f"(?U)(?! ?[{letters}&&[^hw]])(?:[^{letters}0-9{PUNCTUATION}]|{URL_PATTERN})++"
    )
    return trim(
        regexp_replace(
            regexp_replace(folded, noise_pattern, " "),
            REPEATED_PUNCTUATION_PATTERN,
            "$1",
        )
    )


def is_nonempty_after_normalization(text: Column | str) -> Column:
    """Check whether ``normalize_text`` returns a non-empty string.

    Short-circuits when a Cyrillic letter precedes any possible URL, so most texts skip normalization.
    """
    return rlike(text, lit("^[^hwHW]*?[а-яА-Я]")) | (normalize_text(text) != "")


def word_count(text: Column | str) -> Column:
    """Count space-separated tokens, including standalone punctuation."""
    n_bytes = octet_length(text)
    return n_bytes - octet_length(replace(text, lit(" "))) + (n_bytes > 0).cast("int")


def space_tokens(text: Column | str) -> Column:
    """Split on spaces, leaving punctuation attached. Used by sequence models."""
    return when(octet_length(text) == 0, array()).otherwise(split(text, " "))


def letter_tokens(text: Column | str) -> Column:
    """Extract alphabetic tokens for lemmatization and aspect rules. Digits and hyphens act as delimiters."""
    return _extract_matches(text, f"[{LETTERS}]+")


def word_tokens(text: Column | str) -> Column:
    """Extract alphanumeric tokens of at least two characters for TF-IDF."""
    return _extract_matches(text, WORD_CHARACTER + "{2,}")


def topic_tokens(text: Column | str, stop_words: Collection[str]) -> Column:
    """Extract whole words of at least three Cyrillic letters for topic modeling, excluding stop words."""
    return remove_stop_words(
        _extract_matches(
            text, f"(?<!{WORD_CHARACTER})[а-я]{{3,}}+(?!{WORD_CHARACTER})"
        ),
        stop_words,
    )


def content_words(text: Column | str) -> Column:
    """Split on spaces, strip surrounding punctuation, and keep tokens of at least three characters."""
    return _extract_matches(text, f"{WORD_CHARACTER}[^ ]+{WORD_CHARACTER}")


def bigrams(tokens: Column | str) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda a, b: concat(a, lit(" "), b),
    )


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words. Unlike ``array_except``, this does not deduplicate the remaining tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
        if stop_words
        else tokens
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
