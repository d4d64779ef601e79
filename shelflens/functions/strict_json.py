"""Strict JSON parsing that rejects malformed documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, transform, when

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or return null unless it is exactly one JSON value. Mistyped fields are null.

    Plain ``from_json`` ignores trailing content and accepts an object as a single-element array. Wrapping
    the text in an envelope object prevents both, but lets the text inject extra members into the envelope.
    The text must therefore also parse inside an array, where members are not allowed. ``from_json`` also
    treats some syntax errors as type mismatches and continues, so records flagged as corrupt are revalidated.
    """
    as_member = _wrap_in_envelope(text, "", "")
    as_element = _wrap_in_envelope(text, "[", "]")
    envelope = from_json(
        as_member,
        f"value {data_type}, reached_end BOOLEAN, trouble STRING",
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid_member = when(
            parsed["trouble"].isNull(), parsed["reached_end"]
        ).otherwise(_is_fully_parsed(as_member))
        return when(is_valid_member & _is_fully_parsed(as_element), parsed["value"])

    # Bind the envelope to a lambda argument so it is parsed only once, regardless of how many fields are read.
    return transform(array(envelope), unwrap)[0]


def _wrap_in_envelope(text: Column | str, prefix: str, suffix: str) -> Column:
    return concat(lit('{"value":' + prefix), text, lit(suffix + ',"reached_end":true}'))


def _is_fully_parsed(envelope_json: Column) -> Column:
    return from_json(envelope_json, "reached_end BOOLEAN", _JSON_OPTIONS)["reached_end"]
