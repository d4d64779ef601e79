"""Incrementally extract products from search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from shelflens.operators.pages import flatten_products, page_state, parse_pages
from shelflens.sources.tables import read_parquet
from shelflens.streaming.inbox import Inbox
from shelflens.streaming.tables import UpsertTable


def ingest_pages(inbox: Inbox, output: str) -> DataFrame:
    """Append products from new pages to the output table and return all products. See also ``corrupt_pages``.

    Products and corrupt pages are two partitions of one file sink, so they are committed together.
    """
    pages = parse_pages(inbox.read("search_pages").drop("saved_at")).withColumn(
        "state", page_state()
    )
    rows = flatten_products(pages.filter("state != 'empty'"), keep_pages_without=True)
    inbox.drain(
        rows.writeStream.format("parquet")
        .partitionBy("state")
        .option("path", f"{output}/table"),
        output,
    )
    return (
        inbox.spark.read.schema(rows.schema)
        .parquet(f"{output}/table")
        .filter("state = 'ok'")
        .drop("state")
    )


def corrupt_pages(spark: SparkSession, output: str) -> DataFrame:
    """Return the paths of the pages that ``ingest_pages`` could not parse."""
    return (
        read_parquet(spark, f"{output}/table", "page_path STRING, state STRING")
        .filter("state = 'corrupt'")
        .drop("state")
    )


def track_first_sightings(inbox: Inbox, output: str) -> DataFrame:
    """Upsert the earliest record by ``saved_at`` for each category and product, and return the table.

    No watermark is set because pages can arrive arbitrarily late and must still be counted.
    """
    products = flatten_products(parse_pages(inbox.read("search_pages"))).filter(
        "nm_id != 0"
    )
    detail_cols = (
        "page_path",
        "position",
        "name",
        "brand",
        "price",
        "rating",
        "n_reviews",
    )
    earliest_records = (
        products.groupBy("category", "nm_id")
        .agg(
            F.min(struct("saved_at", *detail_cols)).alias("first"),
            count("*").alias("n_sightings"),
        )
        .select(
            "category",
            "nm_id",
            *[f"first.{name}" for name in detail_cols],
            "n_sightings",
        )
    )
    table = UpsertTable(
        inbox.spark, f"{output}/table", earliest_records.schema, ["category", "nm_id"]
    )
    inbox.drain(
        earliest_records.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
    )
    return table.read()
