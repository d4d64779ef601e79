"""Match the raw review dump to a catalog and report how many lines each stage drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from shelflens.domain import MARKS
from shelflens.functions import feedback
from shelflens.functions.columns import evaluate_once
from shelflens.functions.text import strip
from shelflens.operators.joins import join_lookup, bloom_prefilter
from shelflens.sizing import get_shuffle_partitions, is_broadcastable

# 2^14 registers per sketch, for a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def resolve_product_categories(catalog: DataFrame, keep: str = "last") -> DataFrame:
    """Return one category per product, taken from its ``"last"`` or ``"first"`` listing according to ``keep``."""
    agg_fn = {"first": min_by, "last": max_by}[keep]
    return catalog.groupBy("nm_id").agg(agg_fn("category", "seq").alias("category"))


def match_lines_to_products(
    lines: DataFrame, categories: DataFrame, redistribute: bool = False
) -> DataFrame:
    """Parse the well-formed lines for catalog products into reviews. ``mark`` is null unless the review is valid.

    A valid review has a mark and non-empty text. A marketplace-wide dump mostly covers products outside the catalog,
    so their lines are dropped during the scan, before any shuffle or parsing: by the join if the catalog is small
    enough to broadcast, otherwise by a Bloom filter. Set ``redistribute`` to repartition the remaining lines when the
    input has few partitions.
    """
    keyed = lines.withColumn(
        "nm_id", evaluate_once(feedback.extract_product_id_fast(col("line")))
    )
    if not is_broadcastable(categories):
        keyed = bloom_prefilter(keyed, categories, "nm_id")
    matched = join_lookup(keyed, categories, "nm_id")
    if redistribute:
        matched = matched.repartition(
            get_shuffle_partitions(lines.sparkSession), "line_id"
        )
    return (
        matched.withColumn("feedback", evaluate_once(feedback.parse_feedback("line")))
        .filter("feedback.nmId = nm_id")
        .withColumn("text", evaluate_once(strip("feedback.text")))
        .withColumn(
            "mark",
            evaluate_once(
                when(col("text") != "", feedback.extract_mark(col("feedback")))
            ),
        )
        .select(
            "line_id",
            "nm_id",
            "category",
            "mark",
            "feedback.color",
            "text",
            "feedback.answer",
        )
    )


def filter_valid_reviews(matched: DataFrame) -> DataFrame:
    return matched.filter("mark IS NOT NULL")


def compute_sampling_funnel(matched: DataFrame, cap: int | None) -> DataFrame:
    """Return one row per mark with the total matched lines, its valid review count and its sample size at ``cap``."""
    counts = matched.groupBy("mark").count()
    per_mark = ", ".join(
        f"struct({m} AS mark, zeroifnull(sum(if(mark = {m}, count, 0))) AS n_valid)"
        for m in MARKS
    )
    totals = counts.agg(
        expr("zeroifnull(sum(count)) AS n_matched"), expr(f"array({per_mark}) AS marks")
    )
    n_sampled = least("n_valid", lit(cap).cast("bigint")).alias("n_sampled")
    return totals.select("n_matched", inline("marks")).select(
        "mark", "n_matched", "n_valid", n_sampled
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``nm_id`` and its ``status``: 'landed', 'malformed' or 'no_key'."""
    flagged = lines.withColumn(
        "has_key", evaluate_once(feedback.has_raw_product_id("line"))
    )
    parsed = flagged.withColumn(
        "nm_id", evaluate_once(when(col("has_key"), feedback.parse_product_id("line")))
    )
    status_expr = "CASE WHEN nm_id IS NOT NULL THEN 'landed' WHEN has_key THEN 'malformed' ELSE 'no_key' END"
    return parsed.withColumn("status", expr(status_expr)).drop("has_key")


def summarize_line_statuses(classified: DataFrame) -> DataFrame:
    """Count each dump file's lines by status, and the distinct products among its 'landed' lines."""
    counts = classified.groupBy("file_name", "status", "nm_id").count()
    return counts.groupBy("file_name").agg(
        expr("sum(count) AS n_lines"),
        *[
            expr(f"sum(if(status = '{name}', count, 0)) AS n_{name}")
            for name in ("no_key", "malformed", "landed")
        ],
        expr("count(nm_id) AS n_products"),
    )


def estimate_dump_coverage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines with a product id and lines matching the catalog per file, and estimate their distinct products.

    Lines are not parsed. The row with ``file_name`` '' covers the whole dump, by merging the per-file HyperLogLog
    sketches.
    """
    keys = lines.select(
        "file_name", feedback.extract_raw_product_id("line").alias("nm_id")
    )
    catalog_ids = (
        catalog.select("nm_id").distinct().withColumn("listed_id", col("nm_id"))
    )
    by_file = join_lookup(keys, catalog_ids, "nm_id", "left").groupBy("file_name")
    file_stats = by_file.agg(
        count("nm_id").alias("n_keyed"),
        count("listed_id").alias("n_listed"),
        hll_sketch_agg("nm_id", _SKETCH_PRECISION).alias("products"),
        hll_sketch_agg("listed_id", _SKETCH_PRECISION).alias("listed"),
    )
    total_stats = file_stats.selectExpr(
        "'' AS file_name",
        "zeroifnull(sum(n_keyed)) AS n_keyed",
        "zeroifnull(sum(n_listed)) AS n_listed",
        "hll_union_agg(products) AS products",
        "hll_union_agg(listed) AS listed",
    )
    return file_stats.unionByName(total_stats).selectExpr(
        "file_name",
        "n_keyed",
        "n_listed",
        "hll_sketch_estimate(products) AS products_estimate",
        "hll_sketch_estimate(listed) AS listed_estimate",
    )
