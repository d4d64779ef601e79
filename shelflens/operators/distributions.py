"""Quantiles, box plot statistics, histograms and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    struct,
)

from shelflens.functions.columns import bin_index
from shelflens.operators.joins import join_lookup
from shelflens.operators.ranking import with_running_aggregates
from shelflens.sizing import create_local_df
from shelflens.workspace import materialize

_FENCE_TOLERANCE = 1e-9


def value_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value per group. The result is checkpointed because callers read it repeatedly."""
    values = df.select(*group_cols, col(value_col).cast("double").alias("value"))
    return materialize(values.groupBy(*group_cols, "value").count()).filter(
        "value IS NOT NULL"
    )


def exact_quantiles(
    counts: DataFrame, percentiles: Mapping[str, int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``n`` and the named, linearly interpolated percentiles from ``value_counts`` output.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This uses a distributed running
    count to locate the two values around each quantile. Positions are stored as integer hundredths, so a
    quantile that falls on a whole number has no rounding error.
    """
    # Buckets are about 0.02% wide. Counting already deduplicated the values, so repeats cannot skew a bucket.
    magnitude_bucket = expr("floor(asinh(value) * 4096)")
    running_counts = with_running_aggregates(
        counts,
        {"below": ("sum", col("count"))},
        ["value"],
        group_cols,
        magnitude_bucket,
    )
    group_key = struct(*group_cols).alias("_group")
    group_size = F.sum("count").alias("n")
    if group_cols:
        with_totals = join_lookup(
            running_counts.select("*", group_key),
            counts.groupBy(group_key).agg(group_size),
            "_group",
        )
    else:
        with_totals = running_counts.withColumn("n", counts.agg(group_size).scalar())

    def build_quantile_sql(percentile: int) -> str:
        position = f"({percentile} * (n - 1))"
        lower, upper = (
            f"max(if(below <= ({position} + {offset}) div 100, value, NULL))"
            for offset in (0, 99)
        )
        return f"{lower} + ({upper} - {lower}) * max({position} % 100) / 100"

    quantiles = [
        expr(build_quantile_sql(percentile)).alias(name)
        for name, percentile in percentiles.items()
    ]
    return with_totals.groupBy(*group_cols).agg(
        expr("zeroifnull(max(n)) AS n"), *quantiles
    )


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    group_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one estimate per group, measure and percentile, using mergeable sketches with rank error n / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
        for name in measures
    ]
    unpivoted = (
        df.groupBy(group_col)
        .agg(count("*").alias("n"), *sketches)
        .unpivot([group_col, "n"], list(measures), "measure", "estimate")
    )
    exploded_estimates = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    )
    return unpivoted.select(group_col, "measure", "n", exploded_estimates).select(
        group_col, "measure", "pct", "n", "estimate"
    )


def box_stats(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute each group's quartiles, whiskers within 1.5 IQR, and low and high outlier counts."""
    counts = value_counts(df, value_col, [group_col])
    quartiles = exact_quantiles(counts, {"q1": 25, "median": 50, "q3": 75}, [group_col])
    with_outlier_flags = join_lookup(counts, quartiles, group_col).selectExpr(
        "*",
        f"value < q1 - 1.5D * (q3 - q1) - {_FENCE_TOLERANCE} AS low",
        f"value > q3 + 1.5D * (q3 - q1) + {_FENCE_TOLERANCE} AS high",
    )
    return with_outlier_flags.groupBy(group_col, "n", "q1", "median", "q3").agg(
        expr("least(min(if(low OR high, NULL, value)), q1) AS whisker_low"),
        expr("greatest(max(if(low OR high, NULL, value)), q3) AS whisker_high"),
        expr("sum(if(low, count, 0)) AS n_low"),
        expr("sum(if(high, count, 0)) AS n_high"),
    )


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram definition: the SQL expression to bin, the bin edges and an optional grouping column."""

    value: str
    edges: Sequence[float]
    by: str | None = None


def compute_histograms(df: DataFrame, specs: Mapping[str, HistogramSpec]) -> DataFrame:
    """Compute several histograms in one pass, including empty bins. ``group`` is '' for ungrouped histograms."""
    spark = df.sparkSession
    with_measures = df.withColumns(
        {f"_{measure}": expr(spec.value) for measure, spec in specs.items()}
    )
    bin_structs = [
        struct(
            lit(measure).alias("measure"),
            (col(spec.by) if spec.by else lit("")).alias("group"),
            bin_index(f"_{measure}", spec.edges).alias("bin"),
        )
        for measure, spec in specs.items()
    ]
    counts = (
        with_measures.select(inline(array(*bin_structs)))
        .groupBy("measure", "group", "bin")
        .count()
    )
    # Emit ungrouped histograms even when the input is empty.
    placeholder_rows = [
        (measure, "", None, 0) for measure, spec in specs.items() if not spec.by
    ]
    counts = counts.union(
        create_local_df(
            spark,
            placeholder_rows,
            "measure STRING, group STRING, bin INT, count BIGINT",
        )
    )
    sparse_counts = counts.groupBy("measure", "group").agg(
        expr(
            "map_from_entries(collect_list(struct(bin, count)) FILTER (WHERE bin IS NOT NULL)) AS counts"
        )
    )
    bins = [
        (measure, index, float(low), float(high))
        for measure, spec in specs.items()
        for index, (low, high) in enumerate(zip(spec.edges, spec.edges[1:]))
    ]
    edges = create_local_df(
        spark, bins, "measure STRING, bin INT, low DOUBLE, high DOUBLE"
    )
    dense_bins = sparse_counts.join(broadcast(edges), "measure")
    return dense_bins.selectExpr(
        "measure",
        "group",
        "bin",
        "low",
        "high",
        "zeroifnull(try_element_at(counts, bin)) AS n",
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered feature pair over complete rows. Constant features yield null."""
    values = df.selectExpr(*[f"double({name}) AS {name}" for name in features]).dropna()

    def build_correlation_sql(a: str, b: str) -> str:
        x, y = sorted((a, b))
        r = (
            "1D"
            if a == b
            else f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        # Merging partial variances may not give exactly 0 for a constant column, so compare min and max instead.
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"struct('{a}' AS feature_a, '{b}' AS feature_b, if({both_vary}, {r}, NULL) AS r)"

    correlations_sql = ", ".join(
        build_correlation_sql(a, b) for a, b in product(features, features)
    )
    return values.agg(expr(f"array({correlations_sql}) AS cells")).select(
        inline_outer("cells")
    )
