"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys``, ``change`` type and comma-separated changed ``columns`` of every row that differs.

    ``change`` is 'added', 'removed' or 'changed', and ``columns`` is only set for 'changed'. Keys must be unique in
    each input. Both keys and values are compared with null-safe equality.
    """
    value_cols = [name for name in after_df.columns if name not in keys]
    old_df, new_df = (
        df.select(struct(*keys).alias("key"), struct(*value_cols).alias(name))
        for name, df in {"old": before_df, "new": after_df}.items()
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_exprs = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_cols
    ]
    changed_cols = when(change_type == "changed", concat_ws(",", *diff_exprs)).alias(
        "columns"
    )
    return (
        old_df.join(new_df, "key", "full")
        .filter("NOT old <=> new")
        .select("key.*", change_type.alias("change"), changed_cols)
    )
