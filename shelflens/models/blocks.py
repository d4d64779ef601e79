"""Iterative passes over training data, for models that MLlib does not provide.

Rows are hash-partitioned once into *blocks* of bounded size and stored as NumPy arrays. Each pass is one Spark job
that computes per-block statistics under the current parameters and sums them. Failed tasks can safely be retried.

The block count depends on the data, and the task count on the cluster. Each task processes many consecutive blocks
and emits only their sum. Sums follow a fixed binary reduction tree over the block numbers, both within and across
tasks, so a fit is bitwise identical for any number of tasks.

A fit runs thousands of short passes, so the blocks are cached as an RDD. Planning a query and converting every block
to Arrow on each pass would cost more than the pass itself.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.models.tables import HeldTable, JoinedTable, Table, to_matrix, to_vectors
from shelflens.sizing import broadcast_small
from shelflens.workspace import materialize, materialize_as_parquet

BLOCK_ROWS = 2_048
# Caps the size of a task's cached partition, regardless of cluster size.
MAX_BLOCKS_PER_TASK = 256

_FAN_IN = 16
# Broadcast tables with more rows than this are pruned to the rows that the blocks reference.
_WHOLE_TABLE_ROWS = 1 << 15
# Parameters up to this size are shipped in the task closure, which is cheaper than a broadcast for a single pass.
_MAX_CLOSURE_BYTES = 64 << 10

# Task output: statistics rows (task, payload), plus update rows (table, row_id, vector) for the joined tables.
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "task": pa.int64(),
        "payload": pa.binary(),
        "table": pa.string(),
        "row_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
    }
)
_RESULT_SPARK_SCHEMA = from_arrow_schema(_RESULT_ARROW_SCHEMA)

# A block's arrays by name, including "number" (global index), "lane" (index within its round) and "row_ids"
# (sorted IDs of the table rows it references).
Block = dict[str, Any]
BlockBuilder = Callable[[pa.Table], Block]
BlockMapper = Callable[
    [Block, Any, dict[str, np.ndarray]], tuple[dict, dict[str, np.ndarray]]
]
# A subtree's index in the reduction tree and the sum over its blocks. A task's blocks usually form one subtree.
PartialResult = tuple[int, dict]


class PrePickledFunction:
    """A function that is pickled once, at construction, and reused by the tasks of many passes.

    The library is shipped to workers by value, so each pass would otherwise re-pickle all the code the function uses.
    """

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **settings: Any) -> Any:
        return self._function(*args, **settings)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def compute_block_count(n_rows: int, block_rows: int) -> int:
    """Return the number of blocks for ``n_rows``. It is independent of cluster size, so fits are reproducible."""
    return max(1, math.ceil(n_rows / block_rows))


def compute_blocks_per_task(count: int, n_tasks: int, costly: bool = False) -> int:
    """Return the blocks per task, rounded up to a power of two so that they form a complete reduction subtree.

    Rounding up can leave half the cores idle, so ``costly`` passes use three quarters of that size when it needs no
    extra wave of tasks. Each task then covers two subtrees and emits two partial sums.
    """
    full_size = min(
        1 << (math.ceil(count / n_tasks) - 1).bit_length(), MAX_BLOCKS_PER_TASK
    )
    n_waves = math.ceil(count / (full_size * n_tasks))
    reduced_size = full_size // 4 * 3
    return (
        reduced_size
        if costly and reduced_size * n_tasks * n_waves >= count
        else full_size
    )


@contextmanager
def packed(
    frame: DataFrame,
    count: int,
    order: Sequence[str],
    build: BlockBuilder,
    n_tasks: int | None = None,
    costly: bool = False,
) -> Iterator[Blocks]:
    """Pack ``frame`` into ``count`` blocks using ``build``, and cache them for the duration of the context.

    Rows are hashed on the first column of ``order`` and sorted by all its columns, so input partitioning and row order
    have no effect. ``n_tasks`` is the target number of tasks per pass and defaults to one per cluster core. Set
    ``costly`` when processing the blocks takes far longer than transferring their sum.
    """
    with packed_in_rounds(frame, 1, count, order, build, n_tasks, costly) as (blocks,):
        yield blocks


@contextmanager
def packed_in_rounds(
    frame: DataFrame,
    n_rounds: int,
    count: int,
    order: Sequence[str],
    build: BlockBuilder,
    n_tasks: int | None = None,
    costly: bool = False,
) -> Iterator[list[Blocks]]:
    """Like ``packed``, but yield ``n_rounds`` disjoint datasets of ``count`` blocks. A pass reads only its own."""
    per_task = compute_blocks_per_task(
        count, n_tasks or frame.sparkSession.sparkContext.defaultParallelism, costly
    )
    n_tasks = math.ceil(count / per_task)

    def pack_block(rows: pa.Table) -> pa.Table:
        block_id = rows["number"][0].as_py()
        arrays = build(rows.sort_by([(name, "ascending") for name in order]))
        block = {
            "number": block_id,
            "lane": block_id % count,
            "row_ids": np.empty(0, np.int64),
            **arrays,
        }
        keys = {name: rows[name][:1] for name in ("round", "task", "number")}
        return pa.table(
            {
                **keys,
                "row_ids": [block["row_ids"].astype(np.int64)],
                "payload": [pickle.dumps(block)],
            }
        )

    bucketed_df = frame.withColumn(
        "number", pmod(F.hash(order[0]), lit(n_rounds * count))
    )
    assignment_exprs = (
        f"int(number div {count}) AS round",
        f"int(number % {count} div {per_task}) AS task",
    )
    assigned_df = bucketed_df.selectExpr("*", *assignment_exprs)
    schema = "round INT, task INT, number INT, row_ids ARRAY<BIGINT>, payload BINARY"
    if n_rounds == 1:
        round_dfs = [
            materialize(
                _partition_by_task(assigned_df, n_tasks)
                .groupBy("task", "number")
                .applyInArrow(pack_block, schema)
            )
        ]
    else:
        # Assign consecutive blocks to each task, so that it writes to only a few round partition directories.
        sharded_df = assigned_df.withColumn(
            "share", expr(f"int(number div {n_rounds * per_task})")
        )
        by_block = sharded_df.repartitionById(n_tasks, "share").groupBy(
            "share", "number"
        )
        blocks_df = materialize_as_parquet(
            by_block.applyInArrow(pack_block, schema), "round"
        )
        round_dfs = [
            _partition_by_task(blocks_df.where(col("round") == round_id), n_tasks)
            for round_id in range(n_rounds)
        ]
    with ExitStack() as stack:
        yield [
            stack.enter_context(_persist_blocks(round_df, n_tasks, per_task))
            for round_df in round_dfs
        ]


@contextmanager
def _persist_blocks(frame: DataFrame, n_tasks: int, per_task: int) -> Iterator[Blocks]:
    # Plan the RDD before persisting the DataFrame, so that only passes that join a table fill the DataFrame's cache.
    payloads = (
        frame.select("task", "payload")
        .rdd.map(tuple)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        yield Blocks(frame.persist(), payloads, n_tasks, per_task)
    finally:
        frame.unpersist()
        payloads.unpersist()


def _partition_by_task(rows: DataFrame, n_tasks: int) -> DataFrame:
    return rows.repartitionById(n_tasks, "task").sortWithinPartitions("task", "number")


@dataclass(frozen=True)
class Blocks:
    frame: DataFrame
    payloads: RDD
    n_tasks: int
    per_task: int
    max_answers: int = _FAN_IN

    def summed_on_executors(self) -> Blocks:
        """Return a copy that sends the driver a single sum per pass, at the cost of one more stage.

        Useful when all tasks update mostly the same rows.
        """
        return replace(self, max_answers=1)

    def sweep(
        self, visit: BlockMapper, shared: Any, tables: Mapping[str, Table] | None = None
    ) -> tuple[dict, dict[str, Table]]:
        """Run one pass over the blocks. Return the summed statistics and each table's updates summed by row ID.

        ``visit(block, shared, table_rows)`` receives the block's rows of each table, and returns statistics and
        optional per-table updates with the same shape as those rows. ``shared`` is sent to every task, so it must be
        plain data of a fixed size.
        """
        joined_tables = {
            name: table
            for name, table in (tables or {}).items()
            if isinstance(table, JoinedTable)
        }
        broadcast_tables = {
            name: tuple(self._needed(table))
            for name, table in (tables or {}).items()
            if name not in joined_tables
        }
        n_bytes = sum(vectors.nbytes for _, vectors in broadcast_tables.values())
        if (
            broadcast_tables
            or len(parameters := pickle.dumps((shared, broadcast_tables)))
            > _MAX_CLOSURE_BYTES
        ):
            parameters = broadcast_small(
                self.frame.sparkSession,
                (shared, broadcast_tables),
                n_bytes,
                "parameter rows",
            )
        run_task = partial(
            self._task, visit, parameters, list(joined_tables), self._branch_blocks
        )
        if joined_tables:
            emit_batches = partial(_emit_result_batches, run_task, list(joined_tables))
            results_df = materialize(
                self._with_rows_of(joined_tables).mapInArrow(
                    emit_batches, _RESULT_SPARK_SCHEMA
                )
            )
            partial_results = (
                results_df.where("payload IS NOT NULL")
                .select("task", "payload")
                .rdd.mapValues(pickle.loads)
            )
        else:
            partial_results = self.payloads.mapPartitions(run_task)
        total = self._sum(partial_results)
        if isinstance(parameters, Broadcast):
            parameters.destroy()

        updates = {
            name: HeldTable(*rows) for name, rows in total.get("rows", {}).items()
        }
        for name, table in joined_tables.items():
            vector_sum = array(
                *[F.sum(col("vector")[index]) for index in range(table.width)]
            ).alias("vector")
            sums_df = (
                results_df.where(col("table") == name).groupBy("row_id").agg(vector_sum)
            )
            updates[name] = JoinedTable(sums_df, table.width)
        return total.get("sums", {}), updates

    @cached_property
    def _task(self) -> PrePickledFunction:
        return PrePickledFunction(_map_blocks)

    @property
    def _branch_blocks(self) -> int:
        """Number of blocks in a task's only subtree, or the smaller of its two. Subtree indices use this unit."""
        return self.per_task if self.per_task % 3 else self.per_task // 3

    def _needed(self, table: HeldTable) -> HeldTable:
        return (
            table.only(self._row_ids)
            if len(table.row_ids) > _WHOLE_TABLE_ROWS
            else table
        )

    @cached_property
    def _row_ids(self) -> np.ndarray:
        def get_row_ids(block: Block, *_: object) -> tuple[dict, dict]:
            return {
                "used": (block["row_ids"], np.empty((len(block["row_ids"]), 0)))
            }, {}

        sums, _ = self.sweep(get_row_ids, None)
        return sums["used"][0] if sums else np.empty(0, np.int64)

    def _with_rows_of(self, tables: Mapping[str, JoinedTable]) -> DataFrame:
        joined_df = self.frame
        for index, table in enumerate(tables.values()):
            table_rows_df = self.frame.select(
                "number", explode("row_ids").alias("row_id")
            ).join(table.frame, "row_id")
            sorted_vectors = expr(
                f"sort_array(collect_list(struct(row_id, vector))).vector AS rows_{index}"
            )
            joined_df = joined_df.join(
                table_rows_df.groupBy("number").agg(sorted_vectors), "number"
            )
        return _partition_by_task(joined_df, self.n_tasks).drop(
            "round", "number", "row_ids"
        )

    def _sum(self, answers: RDD) -> dict:
        """Tree-reduce the partial results, so that no process receives output from more than ``_FAN_IN`` tasks."""
        n_partitions = self.n_tasks
        n_subtrees = self.n_tasks * self.per_task // self._branch_blocks
        while n_partitions > self.max_answers:
            n_partitions = n_subtrees = math.ceil(n_subtrees / _FAN_IN)
            answers = (
                answers.keyBy(_parent_index)
                .partitionBy(n_partitions, int)
                .values()
                .mapPartitions(_sum_by_parent)
            )
        return _tree_sum(sorted(answers.collect(), key=itemgetter(0)))


def _parent_index(answer: PartialResult) -> int:
    return answer[0] // _FAN_IN


def _sum_by_parent(answers: Iterable[PartialResult]) -> Iterator[PartialResult]:
    for parent, children in groupby(sorted(answers, key=itemgetter(0)), _parent_index):
        yield parent, _tree_sum(children)


def _map_blocks(
    visit: BlockMapper,
    parameters: Broadcast | bytes,
    joined: Sequence[str],
    branch_blocks: int,
    blocks: Iterator[tuple],
) -> Iterator[PartialResult]:
    """Apply ``visit`` to each block of a partition and yield one partial sum per subtree.

    Each item of ``blocks`` holds the task ID, the pickled block, and that block's rows of each joined table.
    """
    # Python workers run garbage collection after every task. Freezing imported objects saves most of a short task's cost.
    if not gc.get_freeze_count():
        gc.freeze()
    if (first := next(blocks, None)) is None:
        return
    shared, broadcast_tables = (
        parameters.value
        if isinstance(parameters, Broadcast)
        else pickle.loads(parameters)
    )

    def process_block(payload: bytes, *joined_rows: pa.Scalar) -> tuple[int, dict]:
        block = pickle.loads(payload)
        ids = block["row_ids"]
        rows = {
            name: vectors[np.searchsorted(table_ids, ids)]
            for name, (table_ids, vectors) in broadcast_tables.items()
        }
        rows |= {
            name: to_matrix(vectors.values)
            for name, vectors in zip(joined, joined_rows)
        }
        stats, updates = visit(block, shared, rows)
        return block["lane"], {
            "sums": stats,
            "rows": {name: (ids, update) for name, update in updates.items()},
        }

    leaves = (process_block(*block) for _, *block in chain([first], blocks))
    for _, subtree in groupby(leaves, lambda leaf: leaf[0] // (2 * branch_blocks)):
        leftmost = next(subtree)
        yield leftmost[0] // branch_blocks, _tree_sum(chain([leftmost], subtree))


def _emit_result_batches(
    run: Callable[[Iterator[tuple]], Iterator[PartialResult]],
    joined: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial results as Arrow batches, with updates to the joined tables as separate rows."""
    input_rows = (row for batch in batches for row in zip(*batch.columns))
    for subtree_index, total in run(
        (task_id.as_py(), payload.as_buffer(), *rows)
        for task_id, payload, *rows in input_rows
    ):
        for name in total["rows"].keys() & joined:
            ids, sums = total["rows"].pop(name)
            yield _build_result_batch(
                table=[name] * len(ids), row_id=ids, vector=to_vectors(sums)
            )
        yield _build_result_batch(task=[subtree_index], payload=[pickle.dumps(total)])


def _build_result_batch(**columns: Sequence) -> pa.RecordBatch:
    length = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(length, field.type))
        for field in _RESULT_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_RESULT_ARROW_SCHEMA)


def _tree_sum(leaves: Iterable[tuple[int, dict]]) -> dict:
    """Sum (index, statistics) pairs, which must be sorted by index, along the binary tree over those indices.

    A subtree is reduced as soon as a leaf outside it arrives, so only one partial sum per level is kept in memory.
    """
    stack: list[tuple[int, dict]] = []

    def merge_top_two() -> None:
        (_, right), (index, left) = stack.pop(), stack.pop()
        stack.append((index, _merge_stats(left, right)))

    for index, stats in leaves:
        while len(stack) > 1 and stack[-2][0] ^ stack[-1][0] < stack[-1][0] ^ index:
            merge_top_two()
        stack.append((index, stats))
    while len(stack) > 1:
        merge_top_two()
    return stack[0][1] if stack else {}


def _merge_stats(left: Any, right: Any) -> Any:
    """Sum two statistics: dictionaries by key, (ids, rows) pairs by ID, and anything else with ``+``."""
    if isinstance(left, dict):
        return {
            **left,
            **right,
            **{
                key: _merge_stats(left[key], right[key])
                for key in left.keys() & right.keys()
            },
        }
    if isinstance(left, tuple):
        # Both ID arrays are already sorted, so a stable sort merges them in a single pass.
        merged_ids = np.sort(np.concatenate([left[0], right[0]]), kind="stable")
        ids = np.append(
            merged_ids[:1], merged_ids[1:][merged_ids[1:] != merged_ids[:-1]]
        )
        sums = np.zeros((len(ids), left[1].shape[1]), left[1].dtype)
        sums[np.searchsorted(ids, left[0])] = left[1]
        right_indices = np.searchsorted(ids, right[0])
        sums[right_indices] = sums.take(right_indices, axis=0) + right[1]
        return ids, sums
    return left + right
