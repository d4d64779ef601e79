"""Ingest the compressed review dump and extract the reviews of catalog products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, struct, to_json, xxhash64

from shelflens.domain import REVIEWS_PER_MARK, SEED
from shelflens.functions.columns import collect_map
from shelflens.functions.draws import seeded_row_hash
from shelflens.jobs.project import Project
from shelflens.operators import matching
from shelflens.operators.ranking import with_random_position
from shelflens.operators.sampling import capped_sample, with_duplicate_index
from shelflens.sources import schemas
from shelflens.sources.dump_files import extract_line_number, read_dump
from shelflens.sources.reports import write_json_lines
from shelflens.sources.tables import overwrite_table, read_parquet
from shelflens.workspace import materialize_as_parquet

REVIEW_CONTENT_COLUMNS = ("nm_id", "category", "mark", "color", "text", "answer")

_LANDED_SCHEMA = f"{schemas.TABLES['feedback_lines']}, status STRING"


def land_dump(project: Project, dump_path: str) -> DataFrame:
    """Decompress the dump once into a splittable table and return each file's line counts by status.

    Lines with a product id go to the ``status=landed`` partition; the rest are quarantined in other partitions.
    """
    classified_lines = matching.classify_lines(read_dump(project.spark, dump_path))
    stored_df = overwrite_table(
        classified_lines, project.interim("feedback_lines"), partition_by="status"
    )
    return matching.summarize_line_statuses(stored_df)


def damaged_lines(spark: SparkSession, dump_path: str) -> DataFrame:
    """Return the file name, line number, status and length of each rejected line, so the data provider can locate it."""
    rejected = matching.classify_lines(read_dump(spark, dump_path)).filter(
        "status != 'landed'"
    )
    return rejected.select(
        "file_name",
        extract_line_number().alias("line_no"),
        "status",
        length("line").alias("n_chars"),
    )


def _read_landed_lines(project: Project) -> DataFrame:
    lines = read_parquet(
        project.spark, project.interim("feedback_lines"), _LANDED_SCHEMA
    )
    return lines.filter("status != 'malformed'")


def build_reviews(
    project: Project,
    dump_path: str | None,
    catalog: DataFrame,
    cap: int | None = REVIEWS_PER_MARK,
    seed: int = SEED,
) -> DataFrame:
    """Write the valid reviews of catalog products as Parquet and JSON Lines, along with a sampling summary.

    If ``cap`` is set, up to that many reviews are sampled uniformly per mark, and ``review_id`` is the position in the
    shuffled sample. If it is None, all valid reviews are kept, and ``review_id`` is the source line id.
    Without a ``dump_path``, lines are read from the table written by ``land_dump``, which can be scanned in parallel.
    """
    lines = (
        read_dump(project.spark, dump_path)
        if dump_path
        else _read_landed_lines(project)
    )
    matched = matching.match_lines_to_products(
        lines, matching.resolve_product_categories(catalog), redistribute=True
    )
    if cap is None:
        matched = materialize_as_parquet(matched)
        reviews = matching.filter_valid_reviews(matched).withColumnRenamed(
            "line_id", "review_id"
        )
    else:
        # Hash the content and duplicate index into the sampling key, so the sample is independent of file and line order.
        indexed = with_duplicate_index(matched.select(*REVIEW_CONTENT_COLUMNS))
        matched = materialize_as_parquet(
            indexed.withColumn("ticket", xxhash64(to_json(struct(*indexed.columns))))
        )
        sample = capped_sample(
            matching.filter_valid_reviews(matched), ["ticket"], "mark", cap, seed
        )
        reviews = with_random_position(
            sample, "review_id", seeded_row_hash(seed, "shuffle", "ticket")
        )

    stored_df = project.reviews.write(
        reviews.select("review_id", *REVIEW_CONTENT_COLUMNS)
    )
    write_json_lines(stored_df, project.interim("reviews_jsonl"))
    project.sampling_summary.write(
        matching.compute_sampling_funnel(matched, cap).agg(
            F.max("n_matched").alias("n_matched"),
            collect_map("mark", "n_valid").alias("valid_by_mark"),
            collect_map("mark", "n_sampled").alias("sampled_by_mark"),
            lit(cap).cast("bigint").alias("cap"),
            lit(seed).alias("seed"),
        )
    )
    return stored_df
