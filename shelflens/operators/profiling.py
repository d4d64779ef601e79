"""Profile the catalog and reviews to build the tables used by the exploratory charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    bround,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline_outer,
    row_number,
    struct,
    try_divide,
    when,
)

from shelflens.domain import (
    MAX_NEGATIVE_MARK,
    LOW_RATING_THRESHOLD,
    MARKS,
    MAX_SEQUENCE_WORDS,
    SPLITS,
)
from shelflens.functions.columns import collect_map
from shelflens.functions.feedback import is_negative
from shelflens.functions.text import content_words
from shelflens.operators.aspects import has_any_aspect
from shelflens.operators.distributions import (
    HistogramSpec,
    compute_correlations,
    exact_quantiles,
    compute_histograms,
    value_counts,
)

NUMERIC_COLUMNS = ("rating", "price", "n_reviews", "n_photos", "n_colors", "title_len")

# Bin edges: ratings from 1 to 5, ln(1 + reviews) from 0 to 13, prices from 50 to 10,000, and lengths up to 98.
CATALOG_HISTOGRAMS = {
    "rating": HistogramSpec("rating", [1 + step * 0.1 for step in range(41)]),
    "log_reviews": HistogramSpec(
        "log1p(n_reviews)", [13 * step / 40 for step in range(41)]
    ),
    "price": HistogramSpec(
        "price", [50 * 200 ** (step / 39) for step in range(40)], by="category"
    ),
}
REVIEW_LENGTH_HISTOGRAM = HistogramSpec("n_words", range(0, 100, 2))

REVIEW_SEGMENTS = {
    "all": "true",
    "negative": f"mark <= {MAX_NEGATIVE_MARK}",
    "five": "mark = 5",
}


def catalog_histograms(products: DataFrame) -> DataFrame:
    return compute_histograms(products, CATALOG_HISTOGRAMS).withColumnRenamed(
        "group", "category"
    )


def catalog_correlations(products: DataFrame) -> DataFrame:
    return compute_correlations(products, NUMERIC_COLUMNS)


def price_medians(products: DataFrame) -> DataFrame:
    medians = exact_quantiles(
        value_counts(products, "price", ["category"]),
        {"median_price": 50},
        ["category"],
    )
    return medians.withColumnRenamed("n", "n_products")


def mark_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per mark, overall and in each ``split``."""
    split_counts = [
        expr(f"count_if(split = '{split}') AS n_{split}") for split in SPLITS
    ]
    mark_counts = reviews.groupBy("mark").agg(count("*").alias("n"), *split_counts)
    global_window = Window.partitionBy()
    return mark_counts.select(
        "mark",
        "n",
        try_divide("n", F.sum("n").over(global_window)).alias("share"),
        *[f"n_{split}" for split in SPLITS],
        try_divide("n_train", F.sum("n_train").over(global_window)).alias(
            "train_share"
        ),
    )


def class_weight_summary(train: DataFrame, n_classes: int = len(MARKS)) -> DataFrame:
    """Return one row with each mark's count and balanced class weight, n / (``n_classes`` * count)."""
    counts = train.groupBy(col("mark").cast("string").alias("mark")).count()
    summary = counts.agg(
        collect_map("mark", "count").alias("train_counts"), F.sum("count").alias("n")
    )
    weights_expr = f"transform_values(train_counts, (mark, size) -> bround(n / ({n_classes} * size), 4)) AS weights"
    return summary.selectExpr("train_counts", weights_expr)


def review_length_histogram(reviews: DataFrame) -> DataFrame:
    bins = compute_histograms(reviews, {"length": REVIEW_LENGTH_HISTOGRAM})
    return bins.selectExpr("bin", "int(low) AS low", "int(high) AS high", "n")


def length_quantiles(
    df: DataFrame, length_col: str, limit: int, segments: Mapping[str, str]
) -> DataFrame:
    """Compute each segment's exact p50, p95 and p99 length, truncated to integers, and count rows over ``limit``.

    ``segments`` maps segment names to SQL predicates on ``mark``. The quantiles are computed from a frequency
    table, whose size is bounded by the longest text rather than by the number of texts.
    """
    counts = df.groupBy("mark", col(length_col).alias("length")).count()
    segment_structs = [
        f"struct('{name}' AS segment, zeroifnull(sum(count) FILTER (WHERE {condition})) AS n,"
        f" zeroifnull(sum(count) FILTER (WHERE {condition} AND length > {limit})) AS n_over_limit,"
        f" sort_array(collect_list(struct(length, count)) FILTER (WHERE {condition})) AS frequencies)"
        for name, condition in segments.items()
    ]

    def length_at(index_expr: str) -> str:
        initial_expr = "struct(0L AS passed, int(NULL) AS length)"
        merge_expr = f"if(at.passed <= {index_expr}, struct(at.passed + next.count AS passed, next.length AS length), at)"
        return (
            f"aggregate(frequencies, {initial_expr}, (at, next) -> {merge_expr}).length"
        )

    def build_quantile_expr(percentile: int) -> str:
        scaled_index = f"({percentile} * (n - 1))"
        lower = length_at(f"{scaled_index} div 100")
        upper = length_at(f"({scaled_index} + 99) div 100")
        return f"int({lower} + ({upper} - {lower}) * ({scaled_index} % 100) div 100) AS p{percentile}"

    stats = counts.agg(expr(f"array({', '.join(segment_structs)}) AS segments")).select(
        inline_outer("segments")
    )
    return stats.selectExpr(
        "segment", "n", *map(build_quantile_expr, (50, 95, 99)), "n_over_limit"
    )


def review_length_quantiles(
    reviews: DataFrame, limit: int = MAX_SEQUENCE_WORDS
) -> DataFrame:
    return length_quantiles(reviews, "n_words", limit, REVIEW_SEGMENTS)


def top_words_by_mark(
    reviews: DataFrame, lexicon: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the most frequent words for each mark, excluding numbers and general stop words."""
    stop_words = lexicon.filter("kind = 'stop' AND list_name = 'general'").selectExpr(
        "term AS word"
    )
    words = reviews.select("mark", explode(content_words("text_norm")).alias("word"))
    filtered_words = words.filter("word RLIKE '[^0-9]'").join(
        stop_words, "word", "left_anti"
    )
    counts = filtered_words.groupBy("mark", "word").agg(count("*").alias("n"))
    rank = row_number().over(Window.partitionBy("mark").orderBy(desc("n"), "word"))
    return counts.select("mark", rank.alias("word_rank"), "word", "n").filter(
        col("word_rank") <= top_n
    )


def review_coverage(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count products per category: in total, with any review, and with a negative review to explain the rating."""
    reviewed = reviews.groupBy("nm_id").agg(
        bool_or(is_negative()).alias("has_negative")
    )
    by_category = products.join(reviewed, "nm_id", "left").groupBy("category")
    return by_category.agg(
        expr("count(*) AS n_products"),
        expr("count(has_negative) AS n_reviewed"),
        expr("count_if(has_negative) AS n_with_negative"),
        expr("count(has_negative) / count(*) AS share_reviewed"),
    )


def headline_metrics(
    products: DataFrame, tagged_reviews: DataFrame, length_stats: DataFrame
) -> DataFrame:
    """Return a report's headline metrics as one row. ``length_stats`` comes from ``review_length_quantiles``."""
    catalog_stats = products.selectExpr(
        f"struct(count(*) AS n_products, avg(rating) AS rating_mean,"
        f" 100 * avg(int(rating < {LOW_RATING_THRESHOLD}D)) AS pct_low_rated)"
    )
    medians = length_stats.selectExpr(
        "struct(max(if(segment = 'negative', p50, NULL)) AS median_words_negative,"
        " max(if(segment = 'five', p50, NULL)) AS median_words_five)"
    )
    review_stats = struct(
        count("*").alias("n_clean_reviews"),
        count_if(is_negative()).alias("n_negative"),
        (
            100 * avg(when(is_negative(), has_any_aspect(tagged_reviews).cast("int")))
        ).alias("pct_negative_explained"),
    )
    summary = tagged_reviews.agg(review_stats.alias("reviews")).withColumns(
        {"catalog": catalog_stats.scalar(), "medians": medians.scalar()}
    )
    return summary.select("catalog.*", "reviews.*", "medians.*")


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Summarize the uncleaned catalog for the snapshot. Returns one row, or no rows if the catalog is empty."""
    median = exact_quantiles(value_counts(catalog, "price"), {"median": 50}).select(
        bround("median", 2)
    )
    category_stats = catalog.groupBy("category").agg(
        expr("count(*) AS n"),
        expr("count_if(rating > 0) AS n_rated"),
        expr("sum(rating) FILTER (WHERE rating > 0) AS rating_sum"),
    )
    summary = category_stats.agg(
        expr("sum(n) AS n_products"),
        collect_map("category", "n").alias("by_category"),
        expr("bround(try_divide(sum(rating_sum), sum(n_rated)), 3) AS rating_mean"),
    )
    return summary.filter("n_products > 0").withColumn("price_median", median.scalar())


def review_summary(reviews: DataFrame) -> DataFrame:
    """Summarize the uncleaned reviews for the snapshot. Returns one row, or no rows if there are no reviews."""
    counts = reviews.groupBy(
        col("mark").cast("string").alias("mark"), "category"
    ).count()
    totals = counts.groupingSets([["mark"], ["category"]], "mark", "category").agg(
        F.sum("count").alias("n")
    )
    breakdowns = [
        f"map_from_entries(sort_array(collect_list(struct({key}, n)) FILTER (WHERE {key} IS NOT NULL))) AS by_{key}"
        for key in ("mark", "category")
    ]
    return totals.selectExpr(
        "sum(n) FILTER (WHERE mark IS NOT NULL) AS n_reviews", *breakdowns
    ).filter("n_reviews > 0")
