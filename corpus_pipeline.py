"""Build training shards from raw documents: toxicity filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes (spark, docs, sf_dir) and processes all of ``docs``; ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of its input rows,
unmodified. In all stages, null text is treated as empty, long text is not truncated, other columns pass through
regardless of name, and empty input yields empty output. Duplicate rows are kept or dropped together by the filtering
and mixing stages, reduced to one row by near-deduplication, and assigned separate slots by sharding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.llm import queries
from shelflens.llm.decontamination import decontaminate
from shelflens.llm.mixing import fit_mixture, sample_mixture
from shelflens.llm.near_duplicates import drop_near_duplicates
from shelflens.llm.sharding import assign_shards
from shelflens.llm.tables import read_table, store
from shelflens.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``. No-op without labels."""
    return drop_toxic(
        docs,
        queries.fit_toxicity_with_holdout(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item in ``sf_dir``."""
    return decontaminate(docs, queries.load_benchmark_items(spark, sf_dir))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions. Nulls form their own group."""
    return sample_mixture(docs, fit_mixture(docs, queries.BALANCED_RECIPE))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    return assign_shards(docs, queries.N_SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", reject_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
