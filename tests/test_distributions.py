import re

import numpy as np
import pandas as pd
import pytest

from shelflens.operators import distributions, profiling
from shelflens.plans import feedback, inputs, profiles
from shelflens.sizing import create_local_df
from tests.support import to_sorted_rows, compute_integer_quantiles


def test_exact_quantiles_match_numpy(spark, unmerged_partitions):
    rng = np.random.default_rng(3)
    groups = {
        None: rng.normal(0, 1e6, 50),
        "hot": np.repeat(rng.lognormal(size=400), 3),
        "single": np.array([7.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts = distributions.value_counts(
        create_local_df(spark, rows, "key STRING, x DOUBLE"), "x", ["key"]
    )
    result = to_sorted_rows(
        distributions.exact_quantiles(
            counts, {f"p{p}": p for p in (0, 25, 50, 99, 100)}, ["key"]
        )
    )
    assert [row[:2] for row in result] == [
        (key, len(values)) for key, values in groups.items()
    ]
    for key, _, *quantiles in result:
        assert quantiles == pytest.approx(
            np.percentile(groups[key], [0, 25, 50, 99, 100])
        )


def test_length_quantiles_are_exact_and_null_for_empty_segments(spark):
    lengths = [*range(1, 20), 39]
    reviews = create_local_df(
        spark, [(5, length) for length in lengths], "mark INT, n_words INT"
    )
    expected_stats = (20, *compute_integer_quantiles(lengths), 1)
    expected = [
        ("all", *expected_stats),
        ("five", *expected_stats),
        ("negative", 0, None, None, None, 0),
    ]
    assert (
        to_sorted_rows(profiling.review_length_quantiles(reviews, limit=19)) == expected
    )


def test_histogram_matches_numpy_at_bin_edges(spark):
    ratings = [tenths / 10 for tenths in range(5, 56)]
    spec = profiling.CATALOG_HISTOGRAMS["rating"]
    df = create_local_df(
        spark, [(rating,) for rating in [*ratings, None]], "rating DOUBLE"
    )
    bins = to_sorted_rows(
        distributions.compute_histograms(df, {"rating": spec}).select("bin", "n")
    )
    assert bins == list(enumerate(np.histogram(ratings, spec.edges)[0]))


def test_approx_quantiles_are_within_rank_error_bound(spark, small_dir):
    products = inputs.load_products(spark, small_dir).toPandas()
    result = to_sorted_rows(profiles.approx_catalog_quantiles(spark, small_dir))
    assert len(result) == products.category.nunique() * 2 * 5
    for category, measure, pct, n, estimate in result:
        values = np.sort(products[products.category == category][measure])
        ranks = np.flatnonzero(values == estimate) + 1
        assert n == len(values) and np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_dump_coverage_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listed_ids = set(pd.read_parquet(f"{data_dir}/listings.parquet").nm_id)
    ids_by_file = {"": []}
    for _, file_name, line in pd.read_parquet(
        f"{data_dir}/feedback_lines.parquet"
    ).itertuples(index=False):
        parsed_ids = [
            int(digits)
            for digits in re.findall(r'"nmId"\s*:\s*(\d+)', line)[:1]
            if int(digits) < 2**63
        ]
        ids_by_file.setdefault(file_name, []).extend(parsed_ids)
        ids_by_file[""].extend(parsed_ids)

    result = to_sorted_rows(feedback.approx_dump_coverage(spark, data_dir))
    assert [row[0] for row in result] == sorted(ids_by_file)
    for file_name, n_keyed, n_listed, *estimates in result:
        id_groups = ids_by_file[file_name], [
            nm_id for nm_id in ids_by_file[file_name] if nm_id in listed_ids
        ]
        assert (n_keyed, n_listed) == tuple(map(len, id_groups))
        assert all(
            abs(estimate - len(set(ids))) <= 0.05 * len(set(ids)) + 2
            for estimate, ids in zip(estimates, id_groups)
        )
