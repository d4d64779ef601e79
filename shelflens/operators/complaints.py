"""Aggregate complaints per product and prioritize products by risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, bround, col, expr

from shelflens.domain import MAX_NEGATIVE_MARK, LOW_RATING_THRESHOLD, NO_COMPLAINT
from shelflens.functions.columns import evaluate_once
from shelflens.operators.aspects import AspectRules, get_aspect_flag_columns, top_aspect
from shelflens.operators.cleaning import clean_reviews
from shelflens.operators.ranking import with_row_number
from shelflens.sizing import create_local_df
from shelflens.workspace import materialize_as_parquet

MAX_REPORT_LENGTH = 10_000


def count_complaints(tagged_reviews: DataFrame) -> DataFrame:
    """Count each product's reviews, and the ``mentions`` of each aspect in its ``n_base`` base reviews.

    The base is the negative reviews, or all reviews if none is negative. One aggregation covers both cases,
    so heavily reviewed products are partially aggregated before the shuffle and streaming queries can use it.
    """
    is_negative = f"mark <= {MAX_NEGATIVE_MARK}"
    all_counts_sql = ", ".join(
        f"count_if({flag})" for flag in get_aspect_flag_columns(tagged_reviews).values()
    )
    negative_counts_sql = ", ".join(
        f"count_if({flag} AND {is_negative})"
        for flag in get_aspect_flag_columns(tagged_reviews).values()
    )
    counts = tagged_reviews.groupBy("nm_id").agg(
        expr("count(*) AS n_clean"),
        expr(f"count_if({is_negative}) AS n_negative"),
        expr(
            f"if(count_if({is_negative}) > 0, array({negative_counts_sql}), array({all_counts_sql})) AS mentions"
        ),
    )
    return counts.withColumn("n_base", expr("if(n_negative > 0, n_negative, n_clean)"))


def get_main_complaints(tagged_reviews: DataFrame) -> DataFrame:
    """Return the most mentioned aspect for each reviewed product."""
    return count_complaints(tagged_reviews).select(
        "nm_id",
        "n_clean",
        "n_negative",
        top_aspect(col("mentions"), get_aspect_flag_columns(tagged_reviews)).alias(
            "complaint"
        ),
        array_max("mentions").alias("n_mentions"),
    )


def filter_reviewed_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    return products.join(reviews.select("nm_id").distinct(), "nm_id", "left_semi")


def build_risk_report(
    predictions: DataFrame, tagged_reviews: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the reviewed products with the lowest ``pred_rating``, each with its main complaint.

    Products are selected first and their ids are pushed down as a filter to the ``tagged_reviews`` scan,
    so only their reviews are cleaned and tagged.
    """
    if not 0 <= top_n <= MAX_REPORT_LENGTH:
        raise ValueError(
            f"A report lists 0 to {MAX_REPORT_LENGTH:,} products; fix_priorities has no limit."
        )
    columns = ("nm_id", "category", "brand", "n_reviews", "rating")
    candidates = filter_reviewed_products(predictions, tagged_reviews).select(
        *columns, "pred_rating"
    )
    lowest_rated = candidates.orderBy("pred_rating", "nm_id").limit(top_n)
    rows = [(rank, *row) for rank, row in enumerate(lowest_rated.collect(), start=1)]
    ranked_products = create_local_df(
        predictions.sparkSession, rows, f"risk_rank INT, {lowest_rated.schema.toDDL()}"
    )
    complaints = get_main_complaints(
        tagged_reviews.filter(col("nm_id").isin([nm_id for _, nm_id, *_ in rows]))
    )
    return (
        complaints.join(broadcast(ranked_products), "nm_id")
        .withColumn("pred_rating", bround("pred_rating", 3))
        .select(
            "risk_rank", *columns, "pred_rating", "complaint", "n_clean", "n_negative"
        )
        .orderBy("risk_rank")
        .limit(top_n)
    )


def count_at_risk_complaints(
    predictions: DataFrame,
    reviews: DataFrame,
    rules: AspectRules,
    threshold: float = LOW_RATING_THRESHOLD,
) -> DataFrame:
    """Return ``count_complaints`` output and ``pred_rating`` for reviewed products predicted below ``threshold``.

    Takes raw ``reviews`` so that only the reviews of at-risk products are cleaned and tagged.
    """
    # Parquet gives the planner size statistics for the join, so a small product list filters the reviews during the scan.
    at_risk = materialize_as_parquet(
        predictions.filter(col("pred_rating") < threshold).select(
            "nm_id", "pred_rating"
        )
    )
    # Re-derive the join key so later steps cannot inherit the join's partitioning, leaving Spark free to split partitions.
    at_risk_reviews = reviews.join(at_risk, "nm_id", "left_semi").withColumn(
        "nm_id", evaluate_once(col("nm_id"))
    )
    return at_risk.join(
        count_complaints(rules.tag(clean_reviews(at_risk_reviews))), "nm_id"
    )


def rank_fix_priorities(
    predictions: DataFrame,
    reviews: DataFrame,
    rules: AspectRules,
    threshold: float = LOW_RATING_THRESHOLD,
) -> DataFrame:
    """Rank the products from ``count_at_risk_complaints`` by risk, with one row per ranked complaint reason."""
    ranked_products = with_row_number(
        count_at_risk_complaints(predictions, reviews, rules, threshold),
        "risk_rank",
        ["pred_rating", "nm_id"],
    )

    reason_structs = [
        f"struct(mentions[{index}] AS n_mentions, {-index} AS precedence, '{aspect}' AS aspect)"
        for index, aspect in enumerate(rules.forms)
    ]
    mentioned_sql = f"filter(sort_array(array({', '.join(reason_structs)}), false), reason -> reason.n_mentions > 0)"
    no_complaint_sql = (
        f"array(struct(0L AS n_mentions, 0 AS precedence, '{NO_COMPLAINT}' AS aspect))"
    )
    reasons = ranked_products.selectExpr(
        "*",
        f"posexplode(if(array_max(mentions) > 0, {mentioned_sql}, {no_complaint_sql})) AS (at, reason)",
    )
    return reasons.selectExpr(
        "risk_rank",
        "nm_id",
        "pred_rating",
        "n_base",
        "at + 1 AS reason_rank",
        "reason.aspect",
        "reason.n_mentions",
    )
