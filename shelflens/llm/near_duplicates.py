"""Near-duplicate clustering with ProbMinHash: weighted shingles, LSH banding, and exact verification.

Exact duplicates are removed first. Texts whose signatures match on an entire band share a bucket. Buckets are split
into blocks of bounded size, and a *tile* is one block or a pair of blocks. Within a tile, signatures identify the
candidate duplicates; only their texts are fetched and verified, and the task emits a spanning forest of their links.

A bucket with many blocks usually holds one large cluster. Its texts are therefore first compared within single
blocks, which takes linear work and merges most of them. After that, only texts outside the largest cluster need to
be compared with every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    signum,
    substring,
    when,
    xxhash64,
)

from shelflens.llm.arrays import to_binary_array, get_bytes_and_offsets, split_batches
from shelflens.llm.components import find_connected_components
from shelflens.llm.probminhash import Shingles
from shelflens.llm.tables import (
    apply_to_groups,
    document_id,
    document_text,
    store,
    select_id_and_text,
    unpack_rows,
    join_results,
)
from shelflens.operators.joins import join_lookup, bloom_prefilter

_SKETCH_SCHEMA = "doc_id BIGINT, digest BIGINT, signature BINARY, n_shingles BIGINT"
_MEMBER_SCHEMA = "tile BIGINT, doc_id BIGINT, class_id BIGINT"
_LINK_SCHEMA = "a BIGINT, b BIGINT"
_SHINGLES_PER_BLOCK = 300_000
# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
_SCREEN_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts are linked if their shingles have a probability Jaccard similarity of at least ``threshold``.

    With the defaults, banding finds a pair at the threshold with probability 0.99995, and misses a pair at 0.85
    about once in two million. ``block_texts`` limits the number of texts per block and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    seed: int = 42
    block_texts: int = 500

    @property
    def signature_length(self) -> int:
        return self.bands * self.band_width

    @property
    def least_agreement(self) -> float:
        expected = self.threshold * self.signature_length
        return expected - _SCREEN_STANDARD_ERRORS * math.sqrt(
            expected * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster of transitively linked documents.

    Words are lower-cased and split on ASCII whitespace. A text shorter than a shingle matches only texts with
    the same words, so all null, empty and blank texts form one cluster. Long texts are compared in full. Rows with
    the same id share a cluster, and a null id is treated as a very low id. Other columns are ignored, and empty
    input returns no rows.
    """
    ids = docs.select(
        document_id().alias("doc_id"), col("doc_id").cast("long").alias("given_id")
    )
    joined = join_lookup(
        ids, _find_duplicate_members(docs, similarity), "doc_id", "left"
    )
    return joined.select(
        col("given_id").alias("doc_id"),
        coalesce("class_id", "doc_id").alias("class_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster: the one with the smallest ``doc_id``, breaking ties by smallest text."""
    representatives = join_results(
        docs, _find_duplicate_members(docs, similarity)
    ).filter(col("class_id").isNull())
    return unpack_rows(
        representatives.groupBy("doc_id").agg(
            min_by("row", document_text("row.text")).alias("row")
        )
    )


def _find_duplicate_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (doc_id, class_id) for each document that does not have the smallest id in its cluster."""
    sketches = store(
        select_id_and_text(docs).mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    content_cols = ["digest", "n_shingles", "signature"]
    distinct_sketches = store(
        sketches.groupBy(*content_cols).agg(F.min("doc_id").alias("doc_id"))
    )
    components = _cluster_distinct_texts(
        distinct_sketches, select_id_and_text(docs), similarity
    )

    join_keys = ["digest", xxhash64("signature", "n_shingles").alias("sketch")]
    clusters = _with_class_id(distinct_sketches, components).select(
        *join_keys, "class_id"
    )
    members = join_lookup(
        sketches.select("doc_id", *join_keys), clusters, ["digest", "sketch"], "left"
    )
    return store(
        members.filter("doc_id != class_id")
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
    )


def _cluster_distinct_texts(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = store(_find_candidate_buckets(sketches, similarity))
    candidates = sketches.join(members, "doc_id", "left_semi").select(
        "doc_id", "signature"
    )
    by_id = (
        bloom_prefilter(texts, members, "doc_id")
        .join(candidates, "doc_id")
        .groupBy("doc_id")
    )
    candidates = store(
        by_id.agg(F.min("text").alias("text"), F.min("signature").alias("signature"))
    )

    multi_block_members = members.filter("bucket_load > 1")
    if multi_block_members.isEmpty():
        return find_connected_components(
            _verify_links(_build_single_block_tiles(members), candidates, similarity)
        )
    load_window = Window.partitionBy("doc_id").orderBy(desc("bucket_load"), "bucket")
    top_two_buckets = multi_block_members.withColumn(
        "place", row_number().over(load_window)
    ).filter("place <= 2")
    # Set the band to 0 so that no pair is skipped as already handled by an earlier band.
    initial_tiles = _build_single_block_tiles(
        top_two_buckets.withColumn("band", lit(0))
    )
    components = find_connected_components(
        _verify_links(initial_tiles, candidates, similarity)
    )
    return find_connected_components(
        components.union(
            _verify_links(
                _build_unresolved_tiles(members, components), candidates, similarity
            )
        )
    )


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets with more than one text.

    ``load`` is the fraction of a block that a text occupies, and ``bucket_load`` is the sum over its bucket.
    """
    band_bytes = 2 * similarity.band_width
    bands = range(similarity.bands)
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in bands
    ]
    load = least(
        greatest(
            col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1 / similarity.block_texts)
        ),
        lit(0.5),
    )
    members = sketches.select(
        "doc_id",
        load.alias("load"),
        posexplode(array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"), F.sum("load").alias("bucket_load")
    )
    return join_lookup(members, buckets.filter("n > 1").drop("n"), "bucket")


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    tile = xxhash64("bucket", _assign_block(ceil("bucket_load"))).alias("tile")
    return members.select(
        tile, "band", "doc_id", col("doc_id").alias("class_id"), lit(0).alias("side")
    )


def _build_unresolved_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that cover every unresolved pair of members in each bucket.

    Pairs within a bucket's largest cluster are skipped if that cluster exceeds one block, as are buckets with only
    one cluster. ``side`` is -1 or 1 for the two blocks of a tile, and 0 in a single-block tile.
    """
    members = _with_class_id(members, components)
    cluster_loads = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    has_large_cluster = F.max("load") > 1
    settled_load = when(has_large_cluster, F.max("load")).otherwise(0)
    buckets = cluster_loads.groupBy("bucket").agg(
        count("*").alias("n_classes"),
        when(has_large_cluster, max_by("class_id", "load")).alias("settled_class"),
        ceil(settled_load).alias("n_settled"),
        ceil(F.sum("load") - settled_load).alias("n_open"),
    )
    members = join_lookup(members, store(buckets.filter("n_classes > 1")), "bucket")

    n_open = col("n_open")
    is_settled = col("class_id").eqNullSafe(col("settled_class"))
    block = when(is_settled, n_open + _assign_block(col("n_settled"))).otherwise(
        _assign_block(n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + col("n_settled"))
    paired = members.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("int")
    return paired.select(
        tile.alias("tile"), "band", "doc_id", "class_id", side.alias("side")
    )


def _verify_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_signatures = tiles.join(candidates.select("doc_id", "signature"), "doc_id")
    screened = apply_to_groups(
        with_signatures,
        "tile",
        partial(_screen_candidates, similarity=similarity),
        _MEMBER_SCHEMA,
    )
    with_texts = screened.join(candidates.select("doc_id", "text"), "doc_id")
    return apply_to_groups(
        with_texts,
        "tile",
        partial(_find_spanning_links, similarity=similarity),
        _LINK_SCHEMA,
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    signature_length = similarity.signature_length
    for batch in split_batches(batches):
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        signatures = shingles.signatures(signature_length, similarity.seed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": shingles.digests().view(np.int64),
                "signature": to_binary_array(
                    signatures, np.arange(len(batch) + 1) * signature_length
                ),
                "n_shingles": np.add.reduceat(
                    shingles.weights, shingles.offsets[:-1], dtype=np.int64
                ),
            }
        )


def _screen_candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> dict[str, np.ndarray]:
    """Return members with a close signature match in another cluster, ignoring pairs that share an earlier band."""
    class_ids = tile["class_id"].to_numpy()
    sides = tile["side"].to_numpy()
    signatures = (
        get_bytes_and_offsets(tile["signature"])[0]
        .view(np.uint16)
        .reshape(len(tile), -1)
        .T
    )
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    right_signatures = np.ascontiguousarray(signatures[:, None, right])
    is_candidate = np.zeros(len(tile), bool)
    for start in range(0, len(left), 32):
        rows = left[start : start + 32]
        matches = np.ascontiguousarray(signatures[:, rows, None]) == right_signatures
        band_matches = matches.reshape(
            similarity.bands, similarity.band_width, len(rows), len(right)
        )
        pair_mask = matches.sum(axis=0, dtype=np.uint16) >= similarity.least_agreement
        pair_mask &= ~band_matches[: tile["band"][0].as_py()].all(axis=1).any(axis=0)
        pair_mask &= class_ids[rows, None] != class_ids[right]
        is_candidate[rows] |= pair_mask.any(axis=1)
        is_candidate[right] |= pair_mask.any(axis=0)
    return {
        name: tile[name].to_numpy()[is_candidate]
        for name in ("tile", "doc_id", "class_id")
    }


def _find_spanning_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> dict[str, np.ndarray]:
    """Return a spanning forest over the tile's clusters, with the same connectivity as all of its similar pairs."""
    shingles = Shingles.of(tile["text"], similarity.shingle_words)
    class_ids = tile["class_id"].to_numpy().copy()
    pair_mask = shingles.similarity_bounds() >= similarity.threshold
    links = []
    for i in range(1, len(tile)):
        candidates = np.flatnonzero(pair_mask[i, :i])
        while len(candidates := candidates[class_ids[candidates] != class_ids[i]]):
            j, candidates = candidates[0], candidates[1:]
            if shingles.similarity(i, j) >= similarity.threshold - 1e-12:
                links.append(sorted((class_ids[i], class_ids[j])))
                class_ids[class_ids == links[-1][1]] = links[-1][0]
    return dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T))
