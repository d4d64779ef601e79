"""Seeded row hashing and deterministic train/val/test splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64


def seeded_row_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the key columns.

    Unlike ``rand``, the result does not depend on partitioning, row order or task retries. Different salts
    give independent values. The hash is one-to-one on a single BIGINT, so distinct ids never collide.
    """
    return xxhash64(lit(f"{seed}/{salt}"), xxhash64(*key_cols))


def split_by_last_digit(key: str) -> Column:
    """Assign a 70/10/20 split by the key's last digit: 0-6 train, 7 val, 8-9 test. Stable as the table grows."""
    last_digit = f"abs({key} % 10)"
    return expr(
        f"CASE WHEN {last_digit} <= 6 THEN 'train' WHEN {last_digit} = 7 THEN 'val' ELSE 'test' END"
    )
