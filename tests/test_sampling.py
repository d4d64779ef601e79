from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelflens.operators import sampling
from shelflens.operators.profiling import class_weight_summary
from shelflens.sizing import create_local_df
from tests.support import to_sorted_rows


def make_marks_df(spark, class_sizes):
    """Build a DataFrame with consecutive ids and ``class_sizes[i]`` rows for mark i + 1."""
    boundaries = np.cumsum(class_sizes).tolist()
    return spark.range(boundaries[-1]).withColumn(
        "mark",
        F.size(F.filter(lit(boundaries), lambda boundary: boundary <= col("id"))) + 1,
    )


def counts(df, *keys):
    return {
        row[:-1] if len(keys) > 1 else row[0]: row[-1]
        for row in to_sorted_rows(df.groupBy(*keys).count())
    }


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [
        (10_443, (2089, 1045)),
        (33_186, (6638, 3319)),
        (0, (0, 0)),
        (1, (1, 0)),
        (10, (2, 1)),
        (15, (3, 2)),
    ],
)
def test_split_sizes(n_rows, expected):
    assert sampling.compute_split_sizes(n_rows) == expected


def test_rejects_split_fractions_that_leave_no_training_data():
    with pytest.raises(ValueError):
        sampling.compute_split_sizes(10, 0.5, 0.5)


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5), st.floats(0, 1))
def test_allocations_sum_to_total_and_are_within_one_of_proportional_share(
    class_sizes, fraction
):
    sample_size = int(fraction * sum(class_sizes))
    allocations = sampling.apportion(sample_size, dict(enumerate(class_sizes)))
    assert sum(allocations.values()) == sample_size
    assert all(
        abs(allocations[index] * sum(class_sizes) - sample_size * size)
        < sum(class_sizes)
        for index, size in enumerate(class_sizes)
    )


def test_random_split_has_exact_sizes_after_several_histogram_passes(spark):
    split_df = sampling.random_split(spark.range(3_000_001), "id")
    assert counts(split_df, "split") == {
        "train": 2_100_000,
        "val": 300_000,
        "test": 600_001,
    }


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(1000)
    baseline_rows = to_sorted_rows(sampling.random_split(df, "id"))
    assert baseline_rows == to_sorted_rows(
        sampling.random_split(df.orderBy(desc("id")).repartition(5), "id")
    )
    assert baseline_rows != to_sorted_rows(sampling.random_split(df, "id", seed=7))


def test_stratified_split_preserves_class_proportions(spark):
    class_sizes = [4156, 1620, 3049, 1, 24_360]
    split_df = sampling.random_split(
        make_marks_df(spark, class_sizes), "id", stratify_by="mark"
    )
    split_counts = counts(split_df, "split")
    split_mark_counts = counts(split_df, "split", "mark")
    assert split_counts == {"train": 23_229, "val": 3319, "test": 6638}
    for split_name, total in split_counts.items():
        assert all(
            abs(
                split_mark_counts.get((split_name, mark), 0)
                - total * size / sum(class_sizes)
            )
            < 2
            for mark, size in enumerate(class_sizes, 1)
        )


@pytest.mark.parametrize("n_rows", [3, 1003])
def test_fold_sizes_differ_by_at_most_one(spark, n_rows):
    df = spark.range(n_rows)
    fold_counts = counts(
        df.withColumn("fold", sampling.random_folds(df, "id", 5)), "fold"
    )
    sizes = [fold_counts.get(fold, 0) for fold in range(1, 6)]
    assert sum(sizes) == n_rows and max(sizes) - min(sizes) == 1


def test_capped_sample_uniformly_downsamples_only_classes_over_the_cap(spark):
    sample_df = sampling.capped_sample(
        make_marks_df(spark, [4166, 1621, 3056, 4742, 68_155]), ["id"], "mark", 20_000
    )
    assert counts(sample_df, "mark") == {1: 4166, 2: 1621, 3: 3056, 4: 4742, 5: 20_000}
    quintile_counts = counts(
        sample_df.where("mark = 5").selectExpr("(id - 13585) div 13631 AS fifth"),
        "fifth",
    )
    assert len(quintile_counts) == 5 and all(
        abs(count - 4000) < 200 for count in quintile_counts.values()
    )


def test_balanced_subsample(spark):
    result_pdf = sampling.balanced_subsample(
        make_marks_df(spark, [300, 100, 2000]), "id", "mark"
    ).toPandas()
    sampled_pdf = result_pdf.dropna()
    assert len(result_pdf) == 2400 and set(result_pdf.per_class) == {100}
    assert sorted(sampled_pdf.position) == list(range(1, 301)) and Counter(
        sampled_pdf.mark
    ) == {1: 100, 2: 100, 3: 100}
    assert all(abs(sampled_pdf.groupby("mark").position.mean() - 150) < 30)


def test_duplicate_index_is_consecutive_for_any_group_size(spark):
    df = create_local_df(
        spark, [("flood",)] * 25 + [(None,)] * 4 + [("single",)], "text STRING"
    )
    expected = [
        (value, index)
        for value, n_copies in [(None, 4), ("flood", 25), ("single", 1)]
        for index in range(1, n_copies + 1)
    ]
    assert (
        to_sorted_rows(sampling.with_duplicate_index(df, copies_per_task=4)) == expected
    )


def test_class_weights(spark):
    summary = class_weight_summary(
        make_marks_df(spark, [2909, 1134, 2134, 3310, 13_742])
    ).first()
    assert summary.weights == {
        "1": 1.597,
        "2": 4.0968,
        "3": 2.177,
        "4": 1.4036,
        "5": 0.3381,
    }
