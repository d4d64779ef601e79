"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    map_from_entries,
    sort_array,
    struct,
)


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` exactly once per row. Must be used as a top-level column in a ``select``.

    Predicate pushdown inlines a projected expression into the filter, which repeats an expensive
    parse for every condition. Wrapping the expression in a generator blocks the pushdown.
    """
    return explode(array(value))


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate rows into a single map sorted by key. Keys must be distinct. Intended for summaries."""
    return map_from_entries(sort_array(collect_list(struct(key, value))))


def bin_index(value_sql: str, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of a value, or null if out of range. Only the last bin includes its upper edge.

    Compares against the exact edges, because ``width_bucket`` recomputes them and can misassign boundary values.
    """
    min_edge, *inner_edges, max_edge = (f"{float(edge)!r}D" for edge in edges)
    when_clauses = " ".join(
        f"WHEN {value_sql} < {edge} THEN {index}"
        for index, edge in enumerate(inner_edges)
    )
    return expr(
        f"CASE WHEN {value_sql} < {min_edge} THEN NULL {when_clauses} WHEN {value_sql} <= {max_edge} THEN {len(inner_edges)} END"
    )
