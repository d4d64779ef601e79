import random
from collections import Counter

import numpy as np
import pytest

from shelflens.functions.draws import seeded_row_hash
from shelflens.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
)


def assert_balanced(sharded_pdf, n_shards, tolerance=0.005):
    sizes = (
        sharded_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
    )
    boundary_errors = np.abs(sizes.cumsum() - sizes.mean() * np.arange(1, n_shards + 1))
    assert boundary_errors.max() <= max(
        tolerance * sizes.mean(), sharded_pdf["size"].max() / 2
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )


def test_shard_boundaries_are_within_tolerance_regardless_of_partitioning(
    spark, unmerged_partitions
):
    rng = random.Random(1)
    docs = make_documents_df(
        spark, [generate_text(rng, rng.randrange(1, 40)) for _ in range(6000)]
    )
    sharded_pdf, repartitioned_pdf = (
        assign_shards(df, 16).toPandas().set_index("doc_id")
        for df in (docs, docs.repartition(5))
    )
    assert_balanced(sharded_pdf, 16)
    assert list(sharded_pdf["size"]) == [
        len(text.encode()) + 1 for text in sharded_pdf.text
    ]
    assert sharded_pdf.sort_index().equals(repartitioned_pdf.sort_index())


def test_zero_tolerance_matches_global_sort_with_cumulative_sum(spark):
    rng = random.Random(3)
    docs = make_documents_df(
        spark, [f"{i} {generate_text(rng, rng.randrange(30))}" for i in range(2000)]
    )
    sharded_pdf = assign_shards(
        docs.withColumn("order", seeded_row_hash(42, "shard", "text")), 7, tolerance=0
    ).toPandas()
    sharded_pdf = sharded_pdf.sort_values("order")
    midpoints = (
        (sharded_pdf["size"].cumsum() - sharded_pdf["size"] / 2)
        * 7
        / sharded_pdf["size"].sum()
    )
    # A document that spans a shard boundary may be assigned to either shard.
    spans_boundary = (
        np.abs(midpoints - midpoints.round())
        < sharded_pdf["size"] / 2 * 7 / sharded_pdf["size"].sum()
    )
    assert sharded_pdf.shard.is_monotonic_increasing and list(
        sharded_pdf.shard[~spans_boundary]
    ) == list(midpoints[~spans_boundary] // 1)


def test_duplicates_share_a_shard_unless_they_overflow_it(spark):
    rng = random.Random(2)
    texts = ["a third of all rows"] * 1500 + [
        generate_text(rng, 5) for _ in range(1000)
    ] * 3
    sharded_pdf = assign_shards(
        make_documents_df(spark, texts), 16, tolerance=0.02
    ).toPandas()
    assert_balanced(sharded_pdf, 16, tolerance=0.02)
    shards_per_text = sharded_pdf.groupby("text")["shard"].nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["a third of all rows"]


@pytest.mark.parametrize("n_shards", [1, 16])
def test_edge_case_rows_are_sharded_without_python_workers(spark, n_shards):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "no id"),
        (4, "long" * 500_000),
    ]
    sharded_df = assign_shards(with_clashing_columns(documents(spark, rows)), n_shards)
    passthrough_columns = [
        name
        for name in COLLIDING_COLUMN_NAMES
        if name.lower() not in ("size", "shard", "slot")
    ]
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *passthrough_columns,
        "size",
        "shard",
        "slot",
    ] and not uses_python_workers(sharded_df)
    assert Counter(row.size for row in sharded_df.collect()) == {
        1: 2,
        3: 2,
        6: 1,
        2_000_001: 1,
    }
    assert_balanced(sharded_df.select("size", "shard", "slot").toPandas(), n_shards)


def test_write_shards_preserves_rows(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, map(str, range(200))), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(stored_df.collect()) == sorted(sharded_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []
