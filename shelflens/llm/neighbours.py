"""Approximate nearest neighbour search with cross-polytope LSH, reranked by exact Euclidean distance.

Each vector is assigned to one *cell* (hash bucket) per table. A query probes several cells per table and is compared
with the vectors in them. The number of probes needed depends on the data, so it is calibrated against brute-force
search on a sample. An oversized cell is split into vector blocks and query blocks, which are paired into tiles of
bounded size. Tables are searched a few at a time, so the shuffle files never hold a copy of the vectors for every table.

Input rows are (vec_id, embedding). A row is skipped if its id is null, or its vector is null, zero, or has a null or
non-finite component. Distance is only defined between vectors of equal length, so each length gets its own index.
Duplicate ids are resolved by keeping the smallest vector in array sort order. Other columns are ignored, and a search
with no candidates returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shelflens.functions.draws import seeded_row_hash
from shelflens.llm.arrays import (
    ColumnArrays,
    to_list_array,
    elements_of,
    coalesce_batches,
    find_run_starts,
)
from shelflens.llm.cross_polytope import CrossPolytopeHash
from shelflens.llm.tables import apply_to_groups, store
from shelflens.operators.joins import join_lookup
from shelflens.sizing import broadcast_small, collect_bounded, create_local_df

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_RANKED_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
_MAX_DISTINCT_LENGTHS = 10_000
_VECTORS_PER_BLOCK = 1_024
_VALUES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class LshConfig:
    """LSH index settings.

    Buckets hold about ``bucket_rows`` vectors, but each table has at least two buckets per dimension.

    The probe count is increased until a sample of ``sample_rows`` vectors, selected by a seeded hash of their ids,
    reaches ``target_recall`` against all vectors. The hash functions are centred on that sample's median.
    """

    n_tables: int = 8
    bucket_rows: int = 128
    sample_rows: int = 256
    target_recall: float = 0.98
    seed: int = 42


@dataclass(frozen=True)
class HashTables:
    """LSH tables for vectors of a single length.

    ``entries`` holds the ``n_rows`` vectors and their ``cells``. ``recall`` was measured on the calibration sample.
    """

    entries: DataFrame
    n_rows: int
    hash: CrossPolytopeHash
    k: int
    n_probes: int
    recall: float

    def search(self, queries: DataFrame, tables_per_pass: int) -> Iterator[DataFrame]:
        """Yield the neighbours of valid queries, retrying those with fewer than ``k`` results with 4x the probes."""
        n_buckets = 1 << self.hash.bits
        n_probes = self.n_probes if self.n_rows > self.k else n_buckets
        while n_probes < n_buckets:
            matches = self._probe(queries, n_probes, tables_per_pass)
            completed_ids = matches.filter(col("rank") == self.k).select("query_id")
            queries = store(
                queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            yield matches.join(completed_ids, "query_id", "left_semi")
            if queries.isEmpty():
                return
            n_probes *= 4
        yield self._probe(queries, n_buckets, tables_per_pass)

    def _probe(
        self, queries: DataFrame, n_probes: int, tables_per_pass: int
    ) -> DataFrame:
        queries = store(_with_cells(queries, self.hash, n_probes))
        pass_results = []
        for first_table in range(0, self.hash.n_tables, tables_per_pass):
            probes = _explode_cells(
                queries, first_table * n_probes, tables_per_pass * n_probes
            )
            pass_results.append(
                store(
                    _search_cells(
                        probes,
                        _explode_cells(self.entries, first_table, tables_per_pass),
                        self.k,
                    )
                )
            )
        return store(_rank_top_k(reduce(DataFrame.union, pass_results), self.k))


@dataclass(frozen=True)
class NeighbourIndex:
    by_length: Mapping[int, HashTables]

    def search(self, queries: DataFrame, tables_per_pass: int = 2) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's ``k`` nearest matches, ranked by distance, then id.

        A query never matches its own id. ``tables_per_pass`` sets how many copies of the vectors are shuffled at
        once and does not affect results.
        """
        results = [create_local_df(queries.sparkSession, [], _RANKED_SCHEMA)]
        for length, tables in self.by_length.items():
            results += tables.search(
                select_valid_vectors(queries).filter(size("embedding") == length),
                tables_per_pass,
            )
        return reduce(DataFrame.union, results)


def build_index(
    vectors: DataFrame, k: int = 10, hashing: LshConfig = LshConfig()
) -> NeighbourIndex:
    """Index all valid vectors for ``k``-nearest-neighbour search."""
    valid_vectors = select_valid_vectors(vectors)
    length_col = size("embedding")
    length_counts = (
        collect_bounded(
            valid_vectors.groupBy(length_col).count(),
            _MAX_DISTINCT_LENGTHS,
            "vector lengths",
        )
        .to_pydict()
        .values()
    )
    return NeighbourIndex(
        {
            length: _build_hash_tables(
                valid_vectors.filter(length_col == length), count, k, hashing
            )
            for length, count in zip(*length_counts)
        }
    )


def _build_hash_tables(
    vectors: DataFrame, n_rows: int, k: int, hashing: LshConfig
) -> HashTables:
    sample = store(
        vectors.orderBy(seeded_row_hash(hashing.seed, "calibration", "vec_id")).limit(
            hashing.sample_rows
        )
    )
    queries = sample.withColumn("asks", lit(True)).toArrow()
    centre = np.median(_to_matrix(queries["embedding"]), axis=0)
    bits = max(
        (2 * len(centre) - 1).bit_length(), (n_rows // hashing.bucket_rows).bit_length()
    )
    hasher = CrossPolytopeHash(centre, hashing.n_tables, bits, hashing.seed)
    entries = store(_with_cells(vectors, hasher))

    # Broadcast the sample so the vectors can be compared with it without a shuffle.
    queries_bc = broadcast_small(
        vectors.sparkSession, queries, queries.nbytes, "calibration queries"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pa.table(block)
            for batch in batches
            for block in pa.table(batch).to_batches(_VECTORS_PER_BLOCK)
        )
        tiles = (
            pa.concat_tables([queries_bc.value, block.cast(queries_bc.value.schema)])
            for block in blocks
        )
        return coalesce_batches(
            _merge_top_k((_search_tile(tile, k) for tile in tiles), k)
        )

    ground_truth = _rank_top_k(
        entries.drop("cells")
        .withColumn("asks", lit(False))
        .mapInArrow(search_partition, _MATCH_SCHEMA),
        k,
    )
    ground_truth = store(
        ground_truth.join(sample.toDF("query_id", "query"), "query_id")
    )
    pairs = (
        entries.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "query", "embedding")
        .toArrow()
    )
    return HashTables(
        entries, n_rows, hasher, k, *_calibrate_probes(hasher, pairs, hashing)
    )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def find_exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find exact neighbours by comparing valid queries with all valid vectors of the same length, block by block."""
    return _search_cells(
        *[df.withColumn("cell", size("embedding")) for df in (queries, vectors)], k
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _calibrate_probes(
    hasher: CrossPolytopeHash, pairs: pa.Table, hashing: LshConfig
) -> tuple[int, float]:
    """Return the probes per table that reach the target recall on the ground-truth pairs, and the recall achieved."""
    if not len(pairs):
        return 1, 1.0
    _, first_rows, query_indices = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = _to_matrix(pairs["query"])[first_rows]
    neighbour_cells = hasher.cells(_to_matrix(pairs["embedding"]))
    n_probes = 1
    while True:
        probed_cells = _compute_cells_batched(hasher, queries, n_probes)
        hits = sum(
            np.isin(neighbour_cells[query_indices == i], cells).any(axis=1).sum()
            for i, cells in enumerate(probed_cells)
        )
        if hits >= min(hashing.target_recall, 1) * len(pairs):
            return n_probes, float(hits / len(pairs))
        n_probes = min(math.ceil(1.25 * n_probes), 1 << hasher.bits)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return elements_of(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _compute_cells_batched(
    hasher: CrossPolytopeHash, vectors: np.ndarray, n_probes: int
) -> np.ndarray:
    step = _VALUES_PER_STEP // (n_probes * 2 * hasher.size) + 1
    return np.vstack(
        [
            hasher.cells(vectors[start : start + step], n_probes)
            for start in range(0, len(vectors), step)
        ]
    )


def _with_cells(
    vectors: DataFrame, hasher: CrossPolytopeHash, n_probes: int = 1
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _compute_cells_batched(
                hasher, _to_matrix(batch["embedding"]), n_probes
            )
            yield batch.append_column(
                "cells",
                to_list_array(
                    cells.ravel(), np.arange(len(batch) + 1) * cells.shape[1]
                ),
            )

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        assign_cells, f"vec_id BIGINT, embedding {embedding_type}, cells ARRAY<BIGINT>"
    )


def _explode_cells(vectors: DataFrame, start: int, count: int) -> DataFrame:
    return vectors.withColumn("cell", explode(F.slice("cells", start + 1, count)))


def _search_cells(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    columns = ["cell", "vec_id", "embedding"]
    is_query = col("asks")
    rows = queries.select(*columns, lit(True).alias("asks")).union(
        vectors.select(*columns, lit(False))
    )
    block_counts = [
        ceil(count_if(condition) / _VECTORS_PER_BLOCK)
        for condition in (is_query, ~is_query)
    ]
    cells = rows.groupBy("cell").agg(
        block_counts[0].alias("of_queries"), block_counts[1].alias("of_vectors")
    )
    rows = join_lookup(
        rows,
        store(cells.filter("greatest(of_queries, of_vectors) > 1")),
        "cell",
        "left",
    )

    n_blocks = coalesce(
        when(is_query, col("of_queries")).otherwise(col("of_vectors")), lit(1)
    )
    n_other_blocks = coalesce(
        when(is_query, col("of_vectors")).otherwise(col("of_queries")), lit(1)
    )
    paired = rows.filter(n_other_blocks > 0).withColumn(
        "other", explode(sequence(lit(0), n_other_blocks - 1))
    )
    block = pmod(xxhash64("vec_id"), n_blocks)
    tile = when(is_query, xxhash64("cell", block, "other")).otherwise(
        xxhash64("cell", "other", block)
    )
    tiles = paired.select(tile.alias("tile"), "vec_id", "embedding", "asks")
    matches = apply_to_groups(
        tiles,
        "tile",
        partial(_search_tile, k=k),
        _MATCH_SCHEMA,
        combine=partial(_merge_top_k, k=k),
    )
    return _rank_top_k(matches, k)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    # dense_rank gives a neighbour found in several tables a single rank, and Spark applies the limit before the shuffle.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _search_tile(tile: pa.RecordBatch | pa.Table, k: int) -> ColumnArrays:
    ids = tile["vec_id"].to_numpy()
    points = _to_matrix(tile["embedding"])
    is_query = tile["asks"].to_numpy(False)
    query_rows = np.flatnonzero(is_query)
    vector_rows = np.flatnonzero(~is_query)

    # A matrix product gives squared distances up to a rounding error. Any pair that could be in the top k within
    # that error has its distance recomputed from the coordinate differences.
    sq_norms = np.square(points).sum(axis=1)
    sq_norm_sums = sq_norms[query_rows, None] + sq_norms[vector_rows]
    approx_sq_dists = sq_norm_sums - 2 * points[query_rows] @ points[vector_rows].T
    tolerance = sq_norm_sums * 1e-11
    is_candidate = ids[query_rows, None] != ids[vector_rows]
    if len(vector_rows) > k:
        is_candidate &= (
            approx_sq_dists - tolerance
            <= np.partition(
                np.where(is_candidate, approx_sq_dists + tolerance, np.inf), k - 1
            )[:, [k - 1]]
        )
    rows, columns = np.nonzero(is_candidate)
    query_rows = query_rows[rows]
    vector_rows = vector_rows[columns]
    scores = np.empty(len(rows))
    step = _VALUES_PER_STEP // points.shape[1] + 1
    for chunk in (slice(start, start + step) for start in range(0, len(rows), step)):
        scores[chunk] = np.sqrt(
            np.square(points[query_rows[chunk]] - points[vector_rows[chunk]]).sum(
                axis=1
            )
        )
    return _select_top_k(ids[query_rows], ids[vector_rows], scores, k)


def _merge_top_k(results: Iterator[ColumnArrays], k: int) -> Iterator[ColumnArrays]:
    """Merge tile results within a task. A query appears in many tiles, but only its ``k`` nearest are needed downstream."""
    for batch in coalesce_batches(results, _VALUES_PER_STEP):
        yield _select_top_k(*[column.to_numpy() for column in batch.columns], k)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> ColumnArrays:
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[find_run_starts(query_ids[order], vec_ids[order])]
    nearest = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return {
        "query_id": query_ids[nearest],
        "vec_id": vec_ids[nearest],
        "score": scores[nearest],
    }
