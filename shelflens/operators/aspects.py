"""Rule-based aspect tagging of reviews, using keyword and phrase matching."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    contains,
    count,
    element_at,
    expr,
    lit,
    row_number,
    when,
)

from shelflens.domain import ASPECTS, NO_COMPLAINT
from shelflens.functions.feedback import is_negative
from shelflens.functions.text import LETTERS, letter_tokens
from shelflens.sizing import collect_bounded

MAX_CUES = 100_000

_FLAG_PREFIX = "aspect_"
_WORD_PATTERN = re.compile(f"[{LETTERS}]+")


@dataclass(frozen=True)
class AspectRules:
    """The word forms and phrases that match each aspect. Ties between aspects are broken by their order."""

    forms: Mapping[str, frozenset[str]]
    phrases: Mapping[str, frozenset[str]]

    @classmethod
    def from_lexicon(
        cls, lexicon: DataFrame, lemmas: DataFrame, aspects: Sequence[str] = ASPECTS
    ) -> AspectRules:
        """Build rules from a lexicon, expanding each cue word into all the forms that share its lemma.

        Expanding the hand-written cues once avoids lemmatising every review, so tagging needs no join.
        """
        if not aspects or not all(
            re.fullmatch(r"\w+", aspect, re.ASCII) for aspect in aspects
        ):
            raise ValueError(
                "Name at least one aspect, using only Latin letters, digits and underscores."
            )
        cues_df = lexicon.filter(col("list_name").isin(*aspects)).selectExpr(
            "list_name AS aspect", "kind", "term"
        )
        lemma_lookup_df = lemmas.selectExpr("word AS term", "lemma")
        cue_lemmas_df = (
            cues_df.filter("kind = 'word'")
            .join(lemma_lookup_df, "term", "left")
            .selectExpr("aspect", "kind", "coalesce(lemma, term) AS lemma")
        )
        inflections_df = cue_lemmas_df.join(lemma_lookup_df, "lemma").drop("lemma")
        unmatched_lemmas_df = cue_lemmas_df.withColumnRenamed("lemma", "term").join(
            lemma_lookup_df, "term", "left_anti"
        )
        expanded_df = (
            cues_df.filter("kind = 'phrase'")
            .unionByName(inflections_df)
            .unionByName(unmatched_lemmas_df)
        )
        rows = collect_bounded(
            expanded_df, MAX_CUES, "aspect cues and their forms"
        ).to_pylist()

        def group_terms_by_aspect(kind: str) -> dict[str, frozenset[str]]:
            return {
                aspect: frozenset(
                    row["term"]
                    for row in rows
                    if (row["aspect"], row["kind"]) == (aspect, kind)
                )
                for aspect in aspects
            }

        return cls(group_terms_by_aspect("word"), group_terms_by_aspect("phrase"))

    def tag(self, reviews: DataFrame) -> DataFrame:
        """Add a boolean column per aspect, based on ``text_norm``. This is a projection, so it also supports streaming."""
        flags = {
            _FLAG_PREFIX
            + aspect: reduce(
                or_,
                [
                    contains("text_norm", lit(phrase))
                    for phrase in sorted(self.phrases[aspect])
                ],
                expr(
                    f"exists(_cues, word -> {_build_word_predicate(self.forms[aspect])})"
                ),
            )
            for aspect in self.forms
        }
        return (
            reviews.withColumn("_words", letter_tokens("text_norm"))
            .withColumn(
                "_cues",
                expr(
                    f"filter(_words, word -> {_build_word_predicate(chain(*self.forms.values()))})"
                ),
            )
            .withColumns(flags)
            .drop("_words", "_cues")
        )


def _build_word_predicate(forms: Iterable[str]) -> str:
    """Build a SQL predicate on ``word``. Forms with non-letters can never match and are dropped, so no escaping is needed."""
    literals = ", ".join(
        f"'{form}'" for form in sorted(set(forms)) if _WORD_PATTERN.fullmatch(form)
    )
    return f"word IN ({literals})" if literals else "false"


def get_aspect_flag_columns(tagged_df: DataFrame) -> dict[str, str]:
    """Map each tagged aspect to the name of its flag column, in column order."""
    flag_cols = [
        name
        for name, dtype in tagged_df.dtypes
        if name.startswith(_FLAG_PREFIX) and dtype == "boolean"
    ]
    return {flag.removeprefix(_FLAG_PREFIX): flag for flag in flag_cols}


def has_any_aspect(tagged_df: DataFrame) -> Column:
    return expr(" OR ".join(get_aspect_flag_columns(tagged_df).values()))


def top_aspect(scores: Column, aspects: Iterable[str]) -> Column:
    """Return the aspect with the highest score, or ``NO_COMPLAINT`` if all are 0. ``scores`` is an array in ``aspects`` order."""
    max_score = array_max(scores)
    argmax_aspect = element_at(
        lit(list(aspects)), array_position(scores, max_score).cast("int")
    )
    return when(max_score > 0, argmax_aspect).otherwise(NO_COMPLAINT)


def explode_aspects(tagged_df: DataFrame) -> DataFrame:
    """Return one row per review and flagged ``aspect``."""
    aspects_sql = ", ".join(
        f"if({flag}, '{aspect}', NULL)"
        for aspect, flag in get_aspect_flag_columns(tagged_df).items()
    )
    return tagged_df.withColumn(
        "aspect", expr(f"explode(array({aspects_sql}))")
    ).filter("aspect IS NOT NULL")


def compute_aspect_shares(tagged_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the review count and the share of reviews mentioning each aspect, or any aspect, per ``group_col``."""
    shares = [
        expr(f"avg(int({flag})) AS share_{aspect}")
        for aspect, flag in get_aspect_flag_columns(tagged_df).items()
    ]
    share_any = avg(has_any_aspect(tagged_df).cast("int")).alias("share_any")
    return tagged_df.groupBy(group_col).agg(count("*").alias("n"), *shares, share_any)


def negative_aspects_by_category(tagged_df: DataFrame) -> DataFrame:
    """Compute the aspect shares and the most frequent aspect among each category's negative reviews."""
    share_cols = [f"share_{aspect}" for aspect in get_aspect_flag_columns(tagged_df)]
    top_aspect_col = top_aspect(array(*share_cols), get_aspect_flag_columns(tagged_df))
    return compute_aspect_shares(tagged_df.filter(is_negative()), "category").select(
        "category",
        col("n").alias("n_negative"),
        *share_cols,
        top_aspect_col.alias("leading_aspect"),
    )


def select_aspect_examples(tagged_df: DataFrame, per_aspect: int = 2) -> DataFrame:
    """Return each aspect's first negative reviews by ``review_id``. Spark also applies the limit before the shuffle."""
    example_no = row_number().over(Window.partitionBy("aspect").orderBy("review_id"))
    return (
        explode_aspects(tagged_df.filter(is_negative()))
        .select(
            "aspect",
            example_no.alias("example_no"),
            "review_id",
            "category",
            "mark",
            "text",
        )
        .filter(col("example_no") <= per_aspect)
    )
