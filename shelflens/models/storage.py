"""Save and load trained networks and training checkpoints, and read tensors from a weights table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflens.models.networks.convolutional import ConvolutionalNetwork
from shelflens.models.networks.feedforward import DenseNetwork, PooledNetwork
from shelflens.models.networks.layers import Network, Weights
from shelflens.models.networks.recurrent import RecurrentNetwork
from shelflens.models.networks.transformer import TransformerNetwork
from shelflens.models.tables import HeldTable, JoinedTable
from shelflens.models.training import State
from shelflens.sizing import collect_bounded, create_local_df
from shelflens.sources.tables import overwrite_table, read_parquet
from shelflens.sources.versions import VersionedOutput

MAX_TENSOR_ROWS = 500_000

_TENSOR_CHUNK_SCHEMA = "tensor STRING, start BIGINT, content BINARY"
_PART_BYTES, _FILE_BYTES = 1 << 20, 8 << 20
_STATE_GROUPS = "weights", "moments", "velocity"
_ARCHITECTURES = {
    cls.__name__: cls
    for cls in (
        DenseNetwork,
        PooledNetwork,
        ConvolutionalNetwork,
        RecurrentNetwork,
        TransformerNetwork,
    )
}

Tensor = Mapping[str, Sequence[float]]


def save_tensors(
    spark: SparkSession, path: str, tensors: Mapping[str, np.ndarray], **settings: Any
) -> None:
    """Write arrays losslessly to a Parquet table and store ``settings`` in its commit metadata."""
    buffers = {name: memoryview(values.tobytes()) for name, values in tensors.items()}
    chunks = [
        (name, start, buffer[start : start + _PART_BYTES])
        for name, buffer in buffers.items()
        for start in range(0, len(buffer), _PART_BYTES)
    ]
    n_files = sum(map(len, buffers.values())) // _FILE_BYTES + 1
    specs = {name: (values.dtype.str, values.shape) for name, values in tensors.items()}
    with VersionedOutput(spark, path).new_version(
        tensors=specs, settings=settings
    ) as version_dir:
        create_local_df(spark, chunks, _TENSOR_CHUNK_SCHEMA).coalesce(
            n_files
        ).write.parquet(version_dir)


def load_tensors(
    spark: SparkSession, path: str
) -> tuple[dict[str, np.ndarray], dict[str, Any]]:
    (version_dir, metadata), buffers = VersionedOutput(spark, path).open(), defaultdict(
        bytearray
    )
    for chunk in (
        spark.read.schema(_TENSOR_CHUNK_SCHEMA)
        .parquet(version_dir)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    ):
        buffers[chunk["tensor"]] += chunk["content"]
    specs = metadata["tensors"].items()
    settings = metadata["settings"]
    return {
        name: np.frombuffer(buffers[name], dtype).reshape(shape)
        for name, (dtype, shape) in specs
    }, settings


def save_network(
    spark: SparkSession, path: str, network: Network, weights: Weights, **settings: Any
) -> None:
    """Save the weights with the full network configuration, so the model can be loaded from its path alone."""
    settings |= {"architecture": type(network).__name__, "network": asdict(network)}
    save_tensors(spark, f"{path}/network", weights, **settings)


def load_network(
    spark: SparkSession, path: str
) -> tuple[Network, Weights, dict[str, Any]]:
    weights, settings = load_tensors(spark, f"{path}/network")
    config = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.pop("network").items()
    }
    return _ARCHITECTURES[settings.pop("architecture")](**config), weights, settings


def save_state(spark: SparkSession, path: str, state: State) -> None:
    """Save a training checkpoint. A distributed embedding table is written by the executors, without collecting it."""
    groups = {name: getattr(state, name) for name in _STATE_GROUPS}
    is_distributed = isinstance(state.embedding, JoinedTable)
    if is_distributed:
        overwrite_table(state.embedding.frame, f"{path}/embedding")
    elif state.embedding is not None:
        groups["embedding"] = state.embedding._asdict()
    tensors = {
        f"{group}/{name}": values
        for group, arrays in groups.items()
        for name, values in arrays.items()
    }
    width = state.embedding.width if is_distributed else None
    save_tensors(
        spark, f"{path}/tensors", tensors, steps=state.steps, joined_width=width
    )


def load_state(spark: SparkSession, path: str) -> State:
    (tensors, settings), groups = load_tensors(spark, f"{path}/tensors"), defaultdict(
        dict
    )
    for key, values in tensors.items():
        group, name = key.split("/")
        groups[group][name] = values
    embedding = HeldTable(**groups.pop("embedding")) if "embedding" in groups else None
    if width := settings["joined_width"]:
        embedding = JoinedTable(
            read_parquet(
                spark, f"{path}/embedding", "row_id BIGINT, vector ARRAY<DOUBLE>"
            ),
            width,
        )
    return State(**groups, embedding=embedding, steps=settings["steps"])


def filter_tensor_rows(weights_df: DataFrame, model: str, *tensors: str) -> DataFrame:
    return weights_df.filter((col("model") == model) & col("tensor").isin(*tensors))


def fetch_tensors(
    weights_df: DataFrame, model: str, *tensors: str, optional: Sequence[str] = ()
) -> dict[str, Tensor]:
    """Collect a model's named tensors to the driver. Use only for tensors whose size is fixed by the architecture."""
    tensors_df = filter_tensor_rows(weights_df, model, *tensors, *optional)
    collected = defaultdict(dict)
    for row in collect_bounded(tensors_df, MAX_TENSOR_ROWS, "tensor rows").to_pylist():
        collected[row["tensor"]][row["entry"]] = row["vals"]
    if missing := set(tensors) - set(collected):
        raise LookupError(f"Model {model!r} lacks the tensors {sorted(missing)}.")
    return collected


def parse_layer_weights(name: str, layer: Tensor) -> Weights:
    """Parse a layer stored as one row per output unit, ordered by entry: the input weights followed by the bias."""
    matrix = np.array([layer[entry] for entry in sorted(layer)])
    return {
        f"{name}.weight": np.ascontiguousarray(matrix[:, :-1].T),
        f"{name}.bias": matrix[:, -1],
    }


def get_single_entry(tensor: Tensor) -> Sequence[float]:
    (values,) = tensor.values()
    return values
