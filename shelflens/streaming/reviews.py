"""Incrementally ingest reviews, maintain a capped sample and track each product's main complaint."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, row_number, sha2, unhex

from shelflens.domain import REVIEWS_PER_MARK, SEED
from shelflens.functions.text import is_nonempty_after_normalization
from shelflens.operators.aspects import AspectRules, get_aspect_flag_columns
from shelflens.operators.cleaning import normalize_reviews
from shelflens.operators.complaints import get_main_complaints
from shelflens.operators.matching import (
    match_lines_to_products,
    resolve_product_categories,
    filter_valid_reviews,
)
from shelflens.operators.sampling import capped_sample
from shelflens.sizing import create_local_df
from shelflens.sources.versions import VersionedOutput
from shelflens.streaming.inbox import Inbox
from shelflens.streaming.tables import UpsertTable
from shelflens.workspace import materialize


def _read_review_stream(inbox: Inbox, catalog: DataFrame) -> DataFrame:
    return filter_valid_reviews(
        match_lines_to_products(
            inbox.read("feedback_lines"), resolve_product_categories(catalog)
        )
    )


def ingest_feedback(inbox: Inbox, output: str, catalog: DataFrame) -> DataFrame:
    """Append valid reviews from new dump lines to the output table and return the full table."""
    reviews = _read_review_stream(inbox, catalog)
    inbox.drain(
        reviews.writeStream.format("parquet").option("path", f"{output}/table"), output
    )
    return inbox.spark.read.schema(reviews.schema).parquet(f"{output}/table")


def track_sample(
    inbox: Inbox,
    output: str,
    catalog: DataFrame,
    cap: int = REVIEWS_PER_MARK,
    seed: int = SEED,
) -> DataFrame:
    """Update and return a uniform sample of at most ``cap`` valid reviews per ``mark``.

    The sample keeps the reviews with the lowest pseudorandom sort keys, so it is independent of batch boundaries.
    ``n_seen`` is the running count of valid reviews per mark, and ``slot`` is the row number within a mark's sample.
    """
    reviews = _read_review_stream(inbox, catalog).withColumn(
        "n_seen", lit(None).cast("bigint")
    )
    sample_table = VersionedOutput(inbox.spark, f"{output}/table")
    schema = reviews.schema.toDDL()

    def read_sample() -> DataFrame:
        if sample_table.latest():
            return inbox.spark.read.schema(schema).parquet(sample_table.current())
        return create_local_df(inbox.spark, [], schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= sample_table.latest().get("batch_id", -1):
            return
        candidates = materialize(read_sample().union(batch_df))
        counts = candidates.groupBy("mark").agg(
            expr("zeroifnull(max(n_seen)) + count_if(n_seen IS NULL) AS n_seen")
        )
        sampled = capped_sample(
            candidates.drop("n_seen"), ["line_id"], "mark", cap, seed
        )
        with sample_table.new_version(batch_id=batch_id) as version_dir:
            sampled.join(broadcast(counts), "mark").hint("rebalance").write.parquet(
                version_dir
            )

    inbox.drain(reviews.writeStream.foreachBatch(merge_batch), output)
    return read_sample().withColumn(
        "slot", row_number().over(Window.partitionBy("mark").orderBy("line_id"))
    )


def track_complaints(inbox: Inbox, output: str, rules: AspectRules) -> DataFrame:
    """Upsert the main complaint for each reviewed product and return the table.

    The state store holds a digest of each distinct review and a few counters per product, but no review text.
    """
    tagged = rules.tag(
        normalize_reviews(
            inbox.read("reviews").filter(is_nonempty_after_normalization("text"))
        )
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = tagged.select(
        "nm_id", "mark", digest, *get_aspect_flag_columns(tagged).values()
    )
    deduplicated = digests.mapInArrow(
        _deduplicate_locally, digests.schema
    ).dropDuplicates(["nm_id", "mark", "digest"])
    complaints = get_main_complaints(deduplicated)
    table = UpsertTable(inbox.spark, f"{output}/table", complaints.schema, ["nm_id"])
    inbox.drain(
        complaints.writeStream.outputMode("update").foreachBatch(table.upsert), output
    )
    return table.read()


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to limit skew.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise go to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
