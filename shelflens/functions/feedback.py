"""Column expressions for extracting fields from raw review dump lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    position,
    regexp_extract,
    rlike,
    try_variant_get,
    when,
)

from shelflens.domain import MAX_NEGATIVE_MARK, MARKS
from shelflens.functions.strict_json import parse_json_strict

# JSON keys that may contain the review score, in order of precedence.
SCORE_KEYS = ("productValuation", "valuation", "mark", "rating")

_SCORE_FIELDS = ", ".join(f"{key}: VARIANT" for key in SCORE_KEYS)
FEEDBACK_TYPE = f"STRUCT<nmId: BIGINT, {_SCORE_FIELDS}, color: STRING, text: STRING, answer: STRING>"

# Matches an unquoted product id in a raw line.
PRODUCT_ID_PATTERN = r'"nmId"\s*:\s*([0-9]+)'


def has_raw_product_id(line: Column | str) -> Column:
    return rlike(line, lit(PRODUCT_ID_PATTERN))


def extract_raw_product_id(line: Column | str) -> Column:
    """Extract the first product id by regex, without parsing the JSON. May match a nested id."""
    return regexp_extract(line, PRODUCT_ID_PATTERN, 1).try_cast("bigint")


def parse_product_id(line: Column | str) -> Column:
    """Parse the top-level product id. Returns null if the line is malformed or the id is not an integer."""
    return parse_json_strict(line, "STRUCT<nmId: BIGINT>")["nmId"]


def extract_product_id_fast(line: Column) -> Column:
    """Extract the same id as ``parse_product_id``, but faster. May also return an id for a malformed line.

    Most lines start with their only product id, so they take a regex fast path and only the rest are parsed.
    """
    leading_id = regexp_extract(line, r"^\{" + PRODUCT_ID_PATTERN, 1).try_cast("bigint")
    has_no_other_id = position(lit('"nmId"'), line, lit(3)) == 0
    return coalesce(when(has_no_other_id, leading_id), parse_product_id(line))


def parse_feedback(line: Column | str) -> Column:
    return parse_json_strict(line, FEEDBACK_TYPE)


def extract_mark(feedback: Column) -> Column:
    """Return the first score that casts to a valid mark. 4.7 and "+4" yield 4, while "4.7" and 9 are skipped."""
    scores = [try_variant_get(feedback[key], "$", "int") for key in SCORE_KEYS]
    return coalesce(
        *[when(score.between(MARKS[0], MARKS[-1]), score) for score in scores]
    )


def is_negative(mark_col: str = "mark") -> Column:
    return col(mark_col) <= MAX_NEGATIVE_MARK
