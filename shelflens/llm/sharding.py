"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions.

Documents are ordered by a 64-bit key: a hash of the text followed by a hash of the id. Each shard is therefore a
random sample of the corpus, and duplicate texts are adjacent. Each pass computes an exact 256-bin byte histogram
for every key range with an unresolved splitter. The documents are shuffled once, after all splitters are known.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    when,
    zeroifnull,
)

from shelflens.functions.draws import seeded_row_hash
from shelflens.llm.tables import document_id, pack_rows, store, unpack_rows
from shelflens.operators.ranking import with_row_number

_KEY_BITS = 64
_ID_BITS = 24
_PROBE_BITS = 8
# Slots are ordered by a hash of the id, which spreads duplicates across their shard. They are numbered within ranges
# of about this many bytes, so that no task sorts an entire shard or an entire group of duplicates.
_RANGE_BYTES = 32 << 20
_MIN_RANGE_BITS = 7


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.005, seed: int = 42
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (0-based position within the shard) to ``docs``.

    Each boundary is within ``tolerance`` times the mean shard size of its ideal position or, if documents are too
    large for that, within half the size of the largest document. Identical texts share a shard unless that bound
    requires splitting them. Every row is assigned and counted, including duplicates; a null text has size 1. Small
    inputs may leave some shards empty, and empty input returns no rows. Other columns pass through unless their
    names collide with the new ones. The result does not depend on how the input is partitioned.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = coalesce(col("text").cast("string"), lit(""))
    id_mask = (1 << _ID_BITS) - 1
    id_hash = seeded_row_hash(seed, "slot", document_id())
    key = seeded_row_hash(seed, "shard", text).bitwiseAND(
        ~id_mask
    ) + id_hash.bitwiseAND(id_mask)
    packed_df = pack_rows(
        docs, lot=id_hash, key=key, size=octet_length(text).cast("long") + 1
    )

    sizes_df = store(packed_df.select("key", "size"))
    total_bytes, max_size = sizes_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    targets = [
        total_bytes * shard / n_shards for shard in range(1, n_shards) if total_bytes
    ]
    splitters = find_splitters(
        sizes_df, targets, tolerance * total_bytes / n_shards, max_size / 2
    )

    range_bits = max(
        _MIN_RANGE_BITS, (total_bytes // n_shards // _RANGE_BYTES).bit_length()
    )
    sharded_df = packed_df.withColumn("shard", _shard_id_expr(splitters, 0))
    numbered_df = with_row_number(
        sharded_df,
        "slot",
        ["lot", "key"],
        ["shard"],
        shiftright("lot", _KEY_BITS - range_bits),
    )
    return unpack_rows(
        numbered_df.withColumn("slot", col("slot") - 1), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_splitters(
    sizes_df: DataFrame,
    targets: Sequence[float],
    max_error: float,
    max_duplicate_error: float,
) -> list[int]:
    """For each target, find a key such that the total size of all smaller keys is within ``max_error`` of the target.

    Duplicates of a single text are split only if keeping them together gives an error above ``max_duplicate_error``.
    """
    splitters = []
    # Maps each unresolved target to the key prefix of the range containing it and the total bytes below that range.
    pending: dict[float, tuple[int | None, int]] = {
        target: (None, 0) for target in targets
    }
    shift = _KEY_BITS
    while pending:
        shift -= _PROBE_BITS
        histograms = _collect_histograms(
            sizes_df, {prefix for prefix, _ in pending.values()}, shift
        )
        next_pending = {}
        for target, (prefix, bytes_before) in pending.items():
            bins = histograms[prefix]
            cum_bytes = list(
                accumulate((row.size for row in bins), initial=bytes_before)
            )
            idx = bisect_right(cum_bytes, target) - 1
            error, probe = min(
                (target - cum_bytes[idx], bins[idx].prefix),
                (cum_bytes[idx + 1] - target, bins[idx].prefix + 1),
            )
            if (
                error <= max_error
                or (bins[idx].one_text and error <= max_duplicate_error)
                or shift == 0
            ):
                splitters.append(probe << shift)
            else:
                next_pending[target] = (bins[idx].prefix, cum_bytes[idx])
        pending = next_pending
    return sorted(splitters)


def _collect_histograms(
    sizes_df: DataFrame, parent_prefixes: set[int | None], shift: int
) -> dict[int | None, list[Row]]:
    """Collect the non-empty bins of each parent range in key order, at most 256 rows per splitter.

    A prefix of None denotes the full key range.
    """
    if parent_prefixes != {None}:
        sizes_df = sizes_df.filter(
            shiftright("key", shift + _PROBE_BITS).isin(*parent_prefixes)
        )
    text_hash = shiftright("key", _ID_BITS)
    bins_df = sizes_df.groupBy(shiftright("key", shift).alias("prefix")).agg(
        F.sum("size").alias("size"),
        (F.min(text_hash) == F.max(text_hash)).alias("one_text"),
    )
    histograms = defaultdict(list)
    for row in sorted(bins_df.collect()):
        histograms[
            None if parent_prefixes == {None} else row.prefix >> _PROBE_BITS
        ].append(row)
    return histograms


def _shard_id_expr(splitters: Sequence[int], first_shard: int) -> Column:
    """Build a column expression that maps ``key`` to its shard by binary search over the splitters."""
    if not splitters:
        return lit(first_shard)
    middle = len(splitters) // 2
    lower = _shard_id_expr(splitters[:middle], first_shard)
    upper = _shard_id_expr(splitters[middle + 1 :], first_shard + middle + 1)
    # A splitter above all keys equals the maximum BIGINT plus one, which would overflow as a literal.
    if splitters[middle] == 2 ** (_KEY_BITS - 1):
        return lower
    return when(col("key") < splitters[middle], lower).otherwise(upper)
