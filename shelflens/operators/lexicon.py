"""Stop word lists and display names from the lexicon table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelflens.domain import NO_COMPLAINT
from shelflens.operators.joins import join_lookup
from shelflens.sizing import collect_bounded

MAX_STOP_WORDS = 50_000


def fetch_stop_words(lexicon: DataFrame, list_name: str) -> list[str]:
    terms = lexicon.filter(
        (col("kind") == "stop") & (col("list_name") == list_name)
    ).select("term")
    return sorted(
        set(collect_bounded(terms, MAX_STOP_WORDS, "stop words")["term"].to_pylist())
    )


def with_display_names(df: DataFrame, lexicon: DataFrame, *code_cols: str) -> DataFrame:
    """Add ``<code_col>_title`` with the display name of each category or aspect code, or null if it has none.

    If a code has several names, the minimum is used. The ``NO_COMPLAINT`` placeholder (a dash) is passed through.
    """
    titles = lexicon.filter("kind = 'title'").groupBy("list_name").agg(F.min("term"))
    for code_col in code_cols:
        title = when(col(code_col) == NO_COMPLAINT, NO_COMPLAINT).otherwise(
            col(f"{code_col}_title")
        )
        df = join_lookup(
            df, titles.toDF(code_col, f"{code_col}_title"), code_col, "left"
        ).select(*df.columns, title.alias(f"{code_col}_title"))
    return df
