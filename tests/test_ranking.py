import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr

from shelflens.functions.draws import seeded_row_hash
from shelflens.operators.ranking import (
    with_row_number,
    with_random_position,
    with_running_aggregates,
)
from shelflens.sizing import create_local_df
from tests.support import to_sorted_rows

pytestmark = pytest.mark.usefixtures("unmerged_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [
        (rng.choice(["hot"] * 5 + ["cold", None]), position, rng.randrange(-50, 50))
        for position in range(600)
    ]


@pytest.mark.parametrize("bucket", [None, "place div 37"])
def test_running_aggregates_accumulate_across_buckets(spark, rows, bucket):
    df = create_local_df(spark, rows, "key STRING, place INT, value INT")
    aggregates = {
        agg_name: (agg_name, col("value")) for agg_name in ("sum", "min", "max")
    }
    result = to_sorted_rows(
        with_running_aggregates(
            df, aggregates, ["place"], ["key"], expr(bucket) if bucket else None
        )
    )
    for key in ("hot", "cold", None):
        values = [value for row_key, _, value in rows if row_key == key][:-1]
        expected = zip(
            [0, *accumulate(values)],
            [None, *accumulate(values, min)],
            [None, *accumulate(values, max)],
        )
        assert [row[3:] for row in result if row[0] == key] == list(expected)


def test_row_number_follows_descending_order_with_ties(spark, rows):
    df = create_local_df(spark, rows, "key STRING, place INT, value INT")
    numbered_df = with_row_number(df, "number", [desc("value"), "place"]).select(
        "number", "place"
    )
    assert to_sorted_rows(numbered_df) == list(
        enumerate(
            [row[1] for row in sorted(rows, key=lambda row: (-row[2], row[1]))], 1
        )
    )


def test_random_position_is_a_permutation_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        to_sorted_rows(
            with_random_position(
                spark.range(0, 500, 1, n), "position", seeded_row_hash(1, "test", "id")
            )
        )
        for n in (1, 7)
    )
    positions = [position for _, position in single_partition_rows]
    assert (
        single_partition_rows == multi_partition_rows
        and sorted(positions) == list(range(1, 501)) != positions
    )
