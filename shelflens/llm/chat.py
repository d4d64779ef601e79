r"""Chat formatting with round-trip validation against a grammar, using only DataFrame functions.

    conversation = { "<turn>" field "<text>" field "</turn>" line feed }
    field        = any text without one of the three markers, in which "<\" stands for "<"

Each turn is first rendered without escaping and parsed back. Progressively stricter escaping is applied only if the
parsed turn differs from the original, so ordinary text reaches the model unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelflens.functions.columns import evaluate_once
from shelflens.llm.tables import document_text, store
from shelflens.operators.joins import join_lookup
from shelflens.operators.ranking import with_row_number

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_PART_COLUMNS = ["conv_id", "part", "n_parts"]
_MARKER_SUFFIX_PATTERN = "turn>|text>|/turn>"
# Possessive quantifiers never backtrack, so parsing takes linear time and constant stack space.
_FIELD_PATTERN = f"((?:[^<]++|<(?!{_MARKER_SUFFIX_PATTERN}))*+)"
_TURN_PATTERN = f"\\G{TURN_START}{_FIELD_PATTERN}{TEXT_START}{_FIELD_PATTERN}{TURN_END}"


def _escape_none(content: Column) -> Column:
    return content


def _escape_markers(content: Column) -> Column:
    return regexp_replace(content, f"<(?={_MARKER_SUFFIX_PATTERN})", r"<\\")


def _escape_markers_and_backslashes(content: Column) -> Column:
    return regexp_replace(content, rf"<(?={_MARKER_SUFFIX_PATTERN}|\\)", r"<\\")


_ESCAPE_STEPS = (_escape_none, _escape_markers, _escape_markers_and_backslashes)


def unescape(field: Column) -> Column:
    return replace(field, lit("<\\"), lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs, stopping at the first malformed turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles, texts, lambda role, text: _turn_struct(unescape(role), unescape(text))
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _render_if_round_trips(step: int, escape: Callable[[Column], Column]) -> Column:
    """Render the turn with ``escape``, returning null if the result does not parse back to the original turn."""
    role, text = col("role"), col("text")
    header = concat(lit(TURN_START), escape(role), lit(TEXT_START))
    rendered = concat(header, escape(text), lit(TURN_END))
    fields = [
        rendered.alias("rendered"),
        F.length(header).alias("text_start"),
        lit(step).alias("escape_step"),
    ]
    return when(
        parse_turns(rendered) == array(_turn_struct(role, text)), struct(*fields)
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Return each (conv_id, turn, role, text) row with ``rendered``, ``text_start`` and ``escape_step`` columns."""
    return _render_turns(_select_turn_columns(turns))


def _select_turn_columns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        document_text("role").alias("role"),
        document_text().alias("text"),
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _render_turns(turns: DataFrame) -> DataFrame:
    first_valid_rendering = coalesce(
        *[_render_if_round_trips(*step) for step in enumerate(_ESCAPE_STEPS)]
    )
    return turns.withColumn("rendering", evaluate_once(first_valid_rendering)).select(
        *turns.columns, "rendering.*"
    )


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format conversations as rows of (conv_id, part, n_parts, formatted, loss_spans, n_escaped).

    Each conversation produces one row by default. If ``turns_per_part`` is set, longer conversations are split into
    parts of that many turns, regardless of their ``turn`` values, so that separate tasks can format them. Parts are
    numbered from 1, and concatenating them in order gives the same text as the unsplit conversation.

    ``loss_spans`` holds the (start, length), in zero-based code points, of each text whose role is in ``loss_roles``.
    ``n_escaped`` counts the turns that needed escaping. The full text is parsed again for validation, and the job
    fails if the result differs from the input turns.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other
    columns are ignored. Long texts are not truncated, and empty input produces no rows.
    """
    window = Window.partitionBy(*_PART_COLUMNS).orderBy(*_turn_order())
    length = F.length("rendered")
    offset = (
        F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0)) - length
    )
    text_length = length - col("text_start") - len(TURN_END)
    span = struct(
        (col("offset") + col("text_start")).alias("start"), text_length.alias("length")
    )
    loss_span = when(col("role").isin(*loss_roles), span)

    rendered_df = _render_turns(
        _assign_parts(_select_turn_columns(turns), turns_per_part)
    ).withColumn("offset", offset)
    turn_record = struct(
        "offset",
        "rendered",
        struct("role", "text").alias("source"),
        loss_span.alias("loss_span"),
    )
    parts_df = rendered_df.groupBy(*_PART_COLUMNS).agg(
        sort_array(collect_list(turn_record)).alias("turns"),
        count_if(col("escape_step") > 0).alias("n_escaped"),
    )
    formatted = array_join("turns.rendered", "")
    round_trip_error = raise_error(
        format_string("Conversation %s does not survive formatting.", "conv_id")
    )
    validated = evaluate_once(
        when(parse_turns(formatted) == col("turns.source"), formatted).otherwise(
            round_trip_error
        )
    )
    loss_spans = array_compact("turns.loss_span").alias("loss_spans")
    return parts_df.select(
        *_PART_COLUMNS, validated.alias("formatted"), loss_spans, "n_escaped"
    )


def _assign_parts(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    single_part_cols = {"part": lit(1).cast("long"), "n_parts": lit(1).cast("long")}
    if turns_per_part is None:
        return turns.withColumns(single_part_cols)
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.withColumn("key", struct("conv_id"))
    long_convs_df = store(
        keyed_df.groupBy("key")
        .agg(ceil(count("*") / turns_per_part).alias("n_parts"))
        .filter("n_parts > 1")
    )
    if long_convs_df.isEmpty():
        return turns.withColumns(single_part_cols)

    joined_df = join_lookup(keyed_df, long_convs_df, "key", "left")
    sort_cols = [*_turn_order(), "copy"]
    # Duplicate turns are interchangeable, so any unique tie-breaker lets a range partition boundary fall between them.
    long_turns_df = store(joined_df.filter("n_parts > 1")).withColumn(
        "copy", monotonically_increasing_id()
    )
    partitioned_df = store(
        long_turns_df.repartitionByRange("key", *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    ranked_df = with_row_number(
        partitioned_df, "rank", sort_cols, ["key"], bucket=col("range")
    )
    multi_part_df = ranked_df.withColumn(
        "part", ceil(col("rank") / turns_per_part)
    ).drop("copy", "range", "rank")
    return (
        joined_df.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(multi_part_df)
        .drop("key")
    )


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the parsed output: all turns, and the text selected by the loss mask.

    SHA-256 digests of separate parts cannot be merged, so a conversation's parsed parts are concatenated in one task.
    """

    def concat_parts(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", col_name)))[col_name], ""
        )

    single_part_df = _parse_parts(parts.filter("n_parts = 1")).drop("part")
    grouped_parts = _parse_parts(parts.filter("n_parts > 1")).groupBy("conv_id")
    merged_df = grouped_parts.agg(
        F.sum("n_turns"),
        concat_parts("transcript"),
        concat_parts("loss_text"),
        F.sum("formatted_chars"),
    )
    return single_part_df.union(merged_df).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_parts(parts: DataFrame) -> DataFrame:
    formatted = col("formatted")
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substring(formatted, span.start + 1, span.length)),
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parts.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(transcript, "").alias("transcript"),
        array_join(loss_texts, "").alias("loss_text"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
