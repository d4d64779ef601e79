"""Scoring for ensembles of shallow regression trees using leaf bitmasks (QuickScorer; Lucchese et al., 2015).

Traversing hundreds of trees node by node is dominated by memory latency. Instead, each tree's leaves are encoded from
left to right as the bits of one integer. A split whose condition is false clears the leaves of its left subtree, and
the first remaining leaf is the one a traversal would reach. One lookup per feature thus covers all splits of all trees.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelflens.models.tables import to_matrix
from shelflens.sizing import broadcast_small, collect_bounded
from shelflens.workspace import new_scratch_path

MAX_DEPTH = 6

_N_LEAVES = 1 << MAX_DEPTH
_ALL_LEAVES = (1 << _N_LEAVES) - 1
# Rows per chunk, small enough for their masks to fit in the CPU cache.
_CACHE_CHUNK_ROWS = 64


@dataclass(frozen=True)
class LeafMasks:
    """A random forest encoded as leaf bitmasks.

    ``leaves`` has one row of leaf predictions per tree, and ``tests`` maps each split feature to its thresholds and
    masks. Row n of the masks marks each tree's reachable leaves for a value that exceeds only the first n thresholds.
    """

    leaves: np.ndarray
    tests: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, spark: SparkSession, forest: RandomForestRegressionModel) -> LeafMasks:
        """Build the masks from a forest with continuous features and a depth of at most ``MAX_DEPTH``.

        The tree nodes are read from a saved copy of the model.
        """
        model_path = new_scratch_path(spark, "forest")
        forest.write().save(model_path)
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        rows = collect_bounded(nodes_df, forest.totalNumNodes, "tree nodes").to_pylist()
        nodes = {(row["treeID"], row["id"]): row for row in rows}
        leaves = np.zeros((forest.getNumTrees, _N_LEAVES))
        splits_by_feature = defaultdict(list)

        def index_leaves(tree_id: int, node_id: int, first_leaf: int) -> int:
            node = nodes[tree_id, node_id]
            if node["leftChild"] < 0:
                leaves[tree_id, first_leaf] = node["prediction"]
                return first_leaf + 1
            first_right_leaf = index_leaves(tree_id, node["leftChild"], first_leaf)
            split = node["split"]
            mask = _ALL_LEAVES - (1 << first_right_leaf) + (1 << first_leaf)
            splits_by_feature[split["featureIndex"]].append(
                (split["leftCategoriesOrThreshold"][0], tree_id, mask)
            )
            return index_leaves(tree_id, node["rightChild"], first_right_leaf)

        for tree_id in range(len(leaves)):
            index_leaves(tree_id, 0, 0)
        return cls(
            leaves,
            {
                feature: _build_feature_masks(splits, len(leaves))
                for feature, splits in splits_by_feature.items()
            },
        )

    def mean_of_trees(self, features: np.ndarray) -> np.ndarray:
        """Return each row's mean tree prediction. Trees are summed in MLlib's order, so results match it bitwise."""
        n_trees = len(self.leaves)
        sums = np.empty(len(features))
        lookups = [
            (np.searchsorted(thresholds, features[:, index]), masks)
            for index, (thresholds, masks) in self.tests.items()
        ]
        for start in range(0, len(features), _CACHE_CHUNK_ROWS):
            chunk = slice(start, start + _CACHE_CHUNK_ROWS)
            reachable = np.full((len(sums[chunk]), n_trees), _ALL_LEAVES, np.uint64)
            for n_exceeded, masks in lookups:
                if n_exceeded[chunk].any():
                    reachable &= masks.take(n_exceeded[chunk], axis=0)
            exit_leaves = np.bitwise_count(~reachable & (reachable - 1))
            sums[chunk] = self.leaves.take(
                exit_leaves + np.arange(n_trees) * _N_LEAVES
            ).cumsum(axis=1)[:, -1]
        return sums / n_trees

    def prediction(self, spark: SparkSession, features: Column) -> Column:
        """Return a column of predictions for the ``features`` array column. As in MLlib, nulls raise an error."""
        n_bytes = self.leaves.nbytes + sum(
            masks.nbytes for _, masks in self.tests.values()
        )
        broadcast_masks = broadcast_small(spark, self, n_bytes, "leaf masks")

        @arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            if rows.null_count or rows.flatten().null_count:
                raise ValueError("A forest cannot score null features.")
            return pa.array(broadcast_masks.value.mean_of_trees(to_matrix(rows)))

        return predict(features)


def _build_feature_masks(
    splits: list[tuple[float, int, int]], n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct thresholds and the cumulative masks for one feature.

    Each split is a (threshold, tree ID, mask) tuple. Its mask marks the leaves still reachable above the threshold.
    """
    thresholds, tree_ids, split_masks = zip(*splits)
    unique_thresholds, threshold_indices = np.unique(thresholds, return_inverse=True)
    masks = np.full((len(unique_thresholds) + 1, n_trees), _ALL_LEAVES, np.uint64)
    np.bitwise_and.at(
        masks,
        (threshold_indices + 1, np.array(tree_ids)),
        np.array(split_masks, np.uint64),
    )
    return unique_thresholds, np.bitwise_and.accumulate(masks)
