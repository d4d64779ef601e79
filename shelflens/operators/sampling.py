"""Seeded samples, splits and folds of exact sizes.

Each row gets a uniform 64-bit hash, and a sample of size k is the k rows with the smallest hashes. Only
the k-th smallest hash has to be found, which takes a few histogram passes over the leading bits and no
sort or shuffle of the rows. Rows are then selected by comparing their hash with that cutoff. The input
is scanned more than once, so pass a stored or checkpointed DataFrame.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, shiftright, when

from shelflens.domain import SEED
from shelflens.functions.draws import seeded_row_hash
from shelflens.operators.ranking import with_random_position
from shelflens.sizing import collect_bounded, get_shuffle_partitions

ClassSizes = Mapping[Hashable, int]
Quotas = Mapping[Hashable, Sequence[int]]

_BITS_PER_PASS = 10
_MAX_HISTOGRAM_CELLS = 2_000_000
_COPIES_PER_TASK = 100_000


@dataclass
class _RankSearch:
    """Search state for one order statistic: the ``rank``-th smallest of the ``size`` hashes in [``low``, ``high``]."""

    stratum: Hashable
    rank: int
    size: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    @property
    def found(self) -> bool:
        return self.rank in (0, self.size) or self.low == self.high

    def narrow(self, histogram: list[tuple[int, int]], shift: int) -> None:
        for prefix, count in histogram:
            if prefix << shift < self.low:
                continue
            if self.rank <= count:
                self.low, self.high, self.size = (
                    prefix << shift,
                    ((prefix + 1) << shift) - 1,
                    count,
                )
                return
            self.rank -= count


def _collect_histograms(
    hashes: DataFrame, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    counts = hashes.groupBy(
        "stratum", shiftright("draw", shift).alias("prefix")
    ).count()
    histograms = defaultdict(list)
    for row in (
        collect_bounded(counts, _MAX_HISTOGRAM_CELLS, "histogram cells")
        .sort_by("prefix")
        .to_pylist()
    ):
        histograms[row["stratum"]].append((row["prefix"], row["count"]))
    return histograms


def assign_by_quota(
    df: DataFrame,
    row_hash: Column,
    quota_fn: Callable[[ClassSizes], Quotas],
    stratify_by: str | None = None,
) -> tuple[Column, ClassSizes]:
    """Assign the rows of each ``stratify_by`` class to consecutive subsets of exact sizes, in hash order.

    ``quota_fn`` maps the class sizes to each class's subset sizes. Returns an expression for a row's
    0-based subset index (null for unassigned rows), together with the class sizes.
    """
    stratum = col(stratify_by) if stratify_by else lit("all")
    hashes = df.select(stratum.alias("stratum"), row_hash.alias("draw"))

    shift = 64 - _BITS_PER_PASS
    histograms = _collect_histograms(hashes, shift)
    sizes = {
        key: sum(count for _, count in histogram)
        for key, histogram in histograms.items()
    }
    cutoffs = {
        key: [_RankSearch(key, rank, sizes[key]) for rank in accumulate(quotas)]
        for key, quotas in quota_fn(sizes).items()
    }

    pending = [
        cutoff
        for class_cutoffs in cutoffs.values()
        for cutoff in class_cutoffs
        if not cutoff.found
    ]
    while pending:
        for cutoff in pending:
            cutoff.narrow(histograms[cutoff.stratum], shift)
        if pending := [cutoff for cutoff in pending if not cutoff.found]:
            can_resolve_exactly = (
                max(cutoff.size for cutoff in pending) <= 2**_BITS_PER_PASS
            )
            shift = 0 if can_resolve_exactly else max(shift - _BITS_PER_PASS, 0)
            ranges = [
                col("stratum").eqNullSafe(c.stratum)
                & col("draw").between(c.low, c.high)
                for c in pending
            ]
            histograms = _collect_histograms(hashes.filter(reduce(or_, ranges)), shift)

    subset_exprs = [
        when(stratum.eqNullSafe(key) & (row_hash <= cutoff.high), subset_index)
        for key, class_cutoffs in cutoffs.items()
        for subset_index, cutoff in enumerate(class_cutoffs)
        if cutoff.rank
    ]
    return coalesce(*subset_exprs, lit(None).cast("int")), sizes


def compute_split_sizes(
    n_rows: int, test_fraction: float = 0.2, val_fraction: float = 0.1
) -> tuple[int, int]:
    """Return the test and validation sizes, rounded up. Test is computed first, then validation from the remainder."""
    test_ratio = Fraction(str(test_fraction))
    val_ratio = Fraction(str(val_fraction))
    if test_ratio < 0 or val_ratio < 0 or test_ratio + val_ratio >= 1:
        raise ValueError(
            "The test and val shares must not be negative, and must leave room for train."
        )
    n_test = math.ceil(n_rows * test_ratio)
    return n_test, math.ceil((n_rows - n_test) * val_ratio / (1 - test_ratio))


def apportion(n_samples: int, sizes: ClassSizes) -> dict[Hashable, int]:
    """Allocate ``n_samples`` across classes in proportion to their sizes, using the largest remainder method."""
    total = max(sum(sizes.values()), 1)
    allocations = {key: n_samples * size // total for key, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda key: (-(n_samples * sizes[key] % total), str(key))
    )
    for key in by_remainder[: n_samples - sum(allocations.values())]:
        allocations[key] += 1
    return allocations


def random_split(
    df: DataFrame,
    key_col: str,
    test_fraction: float = 0.2,
    val_fraction: float = 0.1,
    stratify_by: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` with the exact sizes from ``compute_split_sizes``, optionally stratified by ``stratify_by``."""

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        n_test, n_val = compute_split_sizes(
            sum(sizes.values()), test_fraction, val_fraction
        )
        test_sizes = apportion(n_test, sizes)
        val_sizes = apportion(
            n_val,
            {stratum: size - test_sizes[stratum] for stratum, size in sizes.items()},
        )
        return {stratum: (test_sizes[stratum], val_sizes[stratum]) for stratum in sizes}

    split_index, _ = assign_by_quota(
        df, seeded_row_hash(seed, "split", key_col), compute_quotas, stratify_by
    )
    return df.withColumn(
        "split", coalesce(get(lit(["test", "val"]), split_index), lit("train"))
    )


def random_folds(df: DataFrame, key_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Return an expression for the 1-based fold number of each row of ``df``. Fold sizes differ by at most one."""

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        return {
            stratum: [(size + fold) // n_folds for fold in range(n_folds)]
            for stratum, size in sizes.items()
        }

    fold_index, _ = assign_by_quota(
        df, seeded_row_hash(seed, "fold", key_col), compute_quotas
    )
    return fold_index + 1


def capped_sample(
    df: DataFrame, key_cols: Sequence[str], stratify_by: str, cap: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``cap`` rows per class, keeping all rows of smaller classes.

    For a given seed, a row's hash depends only on ``key_cols``, so resampling a previous sample together
    with new rows gives the same result as sampling all rows at once.
    """

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        return {stratum: [min(size, cap)] for stratum, size in sizes.items()}

    subset_index, _ = assign_by_quota(
        df, seeded_row_hash(seed, "sample", *key_cols), compute_quotas, stratify_by
    )
    return df.filter(subset_index.isNotNull())


def balanced_subsample(
    df: DataFrame, key_col: str, stratify_by: str, seed: int = SEED
) -> DataFrame:
    """Undersample every class to the minority class size and give the sampled rows a random overall ``position``.

    No rows are dropped: ``position`` is null for unsampled rows. ``per_class`` is the minority class size.
    """

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        return {stratum: [min(sizes.values())] for stratum in sizes}

    subset_index, sizes = assign_by_quota(
        df, seeded_row_hash(seed, "balance", key_col), compute_quotas, stratify_by
    )
    df = df.withColumn("per_class", lit(min(sizes.values(), default=0)).cast("bigint"))
    sampled = with_random_position(
        df.filter(subset_index.isNotNull()),
        "position",
        seeded_row_hash(seed, "shuffle", key_col),
    )
    return sampled.unionByName(
        df.filter(subset_index.isNull()), allowMissingColumns=True
    )


def with_duplicate_index(
    df: DataFrame, output_col: str = "copy_no", copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Number identical rows from 1. With their content, that identifies rows which have no key.

    Copies are counted before the shuffle, and a row with very many is expanded again by many tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {copies_per_task}))")
    )
    is_skewed = col("_copies") > copies_per_task
    repartitioned = chunks.filter(is_skewed).repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "_first"
    )
    duplicate_index = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task - 1}, _copies)))"
    )
    return (
        chunks.filter(~is_skewed)
        .unionByName(repartitioned)
        .select(*df.columns, duplicate_index.alias(output_col))
    )
