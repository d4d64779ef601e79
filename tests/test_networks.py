"""Tests for gradients and the single-task training step. These tests do not require Spark."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from shelflens.models.minibatches import Examples, Trial, predict, train_minibatches
from shelflens.models.networks.convolutional import ConvolutionalNetwork
from shelflens.models.networks.feedforward import DenseNetwork, PooledNetwork
from shelflens.models.networks.layers import EMBEDDING, ForwardPass
from shelflens.models.networks.recurrent import RecurrentNetwork
from shelflens.models.objectives import CrossEntropy, SquaredError

TOKEN_IDS = np.array(
    [
        [3, 0, 0, 0, 0, 0, 0],
        [1, 2, 3, 4, 5, 1, 2],
        [2, 2, 2, 0, 0, 0, 0],
        [5, 4, 0, 0, 0, 0, 0],
        [4, 1, 0, 0, 0, 0, 0],
    ]
)
DENSE_NETWORK = DenseNetwork((5, 4), feature_means=(0.1, 0.2, 0.3))

NETWORKS = {
    "relu with dropout": replace(DENSE_NETWORK, dropout=0.3),
    "gelu with batch norm": replace(DENSE_NETWORK, activation="gelu", batch_norm=True),
    "selu with embedding": replace(DENSE_NETWORK, activation="selu", embedding_size=2),
    "pooled": PooledNetwork(4, 6),
    "convolutional": ConvolutionalNetwork(4, 3),
    "recurrent": RecurrentNetwork(4, 3),
}


def random_weights(network, rng):
    weights = network.initial_weights(rng)
    weights = {
        name: values + rng.uniform(-0.5, 0.5, values.shape)
        for name, values in weights.items()
    }
    if network.embedding_size:
        weights[EMBEDDING] = np.pad(
            rng.normal(size=(5, network.embedding_size)), ((1, 0), (0, 0))
        )
    return weights


@pytest.mark.parametrize("network", NETWORKS.values(), ids=NETWORKS)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(5)
    weights = random_weights(network, rng)
    features = rng.normal(size=(5, 3))
    labels = np.array([0, 4, 2, 2, 1])
    objective = (
        SquaredError()
        if isinstance(network, DenseNetwork)
        else CrossEntropy((1.0, 2.0, 0.5, 1.0, 3.0))
    )

    def run_forward():
        forward_pass = ForwardPass(weights, np.random.default_rng(6))
        return forward_pass, *objective.loss(
            network.forward(forward_pass, TOKEN_IDS, features), labels
        )

    forward_pass, _, output_gradient = run_forward()
    gradients = forward_pass.backward(output_gradient)
    assert gradients.keys() == {
        name for name in weights if not name.endswith((".mean", ".variance"))
    }
    for name, gradient in gradients.items():
        for index in np.ndindex(gradient.shape):
            if name == EMBEDDING and index[0] == 0:
                continue
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights[name][index] += step
                losses.append(run_forward()[1])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            ), (name, index)


@pytest.mark.parametrize(
    "silenced", [slice(0, 128), slice(128, 256)], ids=["backward", "forward"]
)
def test_each_direction_propagates_gradients_to_all_tokens_of_padded_sequences(
    silenced,
):
    network = RecurrentNetwork(dropout=0)
    rng = np.random.default_rng(9)
    embeddings = np.pad(
        0.1 * rng.standard_normal((6, 128), np.float32), ((1, 0), (0, 0))
    )
    forward_pass = ForwardPass(
        network.initial_weights(rng) | {EMBEDDING: embeddings}, rng
    )
    forward_pass.weights["output.weight"][silenced] = 0
    logits = network.forward(
        forward_pass, np.pad([[1, 0, 0], [2, 3, 4], [5, 6, 0]], ((0, 0), (0, 61))), None
    )
    gradients = forward_pass.backward(
        CrossEntropy((1.0,) * 5).loss(logits, np.array([0, 2, 4]))[1]
    )
    assert gradients[EMBEDDING][1:].any(axis=1).all()


def test_first_adam_step_equals_learning_rate_and_skips_padding_and_unused_tokens():
    network = PooledNetwork(4, 6, dropout=0)
    rng = np.random.default_rng(7)
    initial_weights = random_weights(network, rng)
    updated_weights = {name: values.copy() for name, values in initial_weights.items()}
    examples = Examples(np.array([1, 2, 2]), np.array([0, 1, 3]), np.empty((2, 0)))
    train_minibatches(
        Trial("test", network, 1, 1, 0.01),
        CrossEntropy((1.0,) * 5),
        updated_weights,
        examples,
        np.array([0, 1]),
        rng,
        moments={},
    )
    max_updates = np.abs(updated_weights[EMBEDDING] - initial_weights[EMBEDDING]).max(
        axis=1
    )
    assert max_updates == pytest.approx([0, 0.01, 0.01, 0, 0, 0], abs=1e-5)


def test_predictions_are_independent_of_position_in_batch():
    network = DenseNetwork((64, 33), feature_means=(0.0,) * 13)
    rng = np.random.default_rng(8)
    examples = Examples(
        np.empty(0, int), np.zeros(260, int), np.tile(rng.normal(size=13), (259, 1))
    )
    assert (
        len(
            np.unique(
                predict(network, random_weights(network, rng), examples, rowwise=True)
            )
        )
        == 1
    )


def test_macro_f1_averages_only_observed_classes():
    objective = CrossEntropy((1.0,) * 5)
    stats = objective.tally(np.eye(5)[[0, 0, 2]], np.array([0, 1, 1]))
    assert objective.metrics(stats)["macro_f1"] == pytest.approx((2 / 3 + 0 + 0) / 3)


def test_pooling_computes_mean_without_copying_embeddings_per_token():
    network = PooledNetwork(dropout=0)
    rng = np.random.default_rng(10)
    weights = random_weights(network, rng)
    token_ids = rng.integers(1, 6, (8, 2000))
    token_ids[0], token_ids[1, 3:] = 0, 0
    forward_pass = ForwardPass(weights, rng)
    tracemalloc.start()
    logits = network.forward(forward_pass, token_ids, None)
    forward_pass.backward(np.ones_like(logits))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    embeddings = weights[EMBEDDING][token_ids]
    means = (
        embeddings.sum(axis=1)
        / np.maximum(np.count_nonzero(token_ids, axis=1), 1)[:, None]
    )
    hidden = np.maximum(means @ weights["hidden.weight"] + weights["hidden.bias"], 0)
    assert logits == pytest.approx(
        hidden @ weights["output.weight"] + weights["output.bias"]
    )
    assert peak_bytes < embeddings.nbytes / 4


def test_recurrent_training_stores_gate_activations_once():
    network = RecurrentNetwork()
    rng = np.random.default_rng(11)
    forward_pass = ForwardPass(random_weights(network, rng), rng)
    token_ids = np.pad(rng.integers(1, 6, (32, 2)), ((0, 0), (0, 62)))
    tracemalloc.start()
    forward_pass.backward(np.ones_like(network.forward(forward_pass, token_ids, None)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    gate_bytes = token_ids.size * 4 * network.units * 8
    assert peak_bytes < 3 * gate_bytes


def test_convolution_fuses_all_kernels_into_one_matmul_per_pass():
    matmul_shapes = []

    class MatmulSpy(np.ndarray):
        __array_priority__ = 1

        def __rmatmul__(self, other):
            matmul_shapes.append(self.shape)
            return other @ np.asarray(self)

    network = NETWORKS["convolutional"]
    rng = np.random.default_rng(12)
    weights = random_weights(network, rng)
    kernels = {
        name: weights[name].view(MatmulSpy)
        for name in ("conv3.weight", "conv4.weight", "conv5.weight")
    }
    forward_pass = ForwardPass(weights | kernels, rng)
    forward_pass.backward(np.ones_like(network.forward(forward_pass, TOKEN_IDS, None)))
    assert matmul_shapes == [(4, 36), (12, 3, 4)]


def test_adam_step_fuses_dense_tensors_and_excludes_running_stats(monkeypatch):
    network = NETWORKS["gelu with batch norm"]
    rng = np.random.default_rng(13)
    update_sizes = []
    weights = random_weights(network, rng)
    examples = Examples(np.empty(0, int), np.zeros(129, int), rng.normal(size=(128, 3)))
    monkeypatch.setattr(
        "shelflens.models.minibatches._adam_step",
        lambda values, *_: update_sizes.append(values.size),
    )
    train_minibatches(
        Trial("test", network, 1, 1),
        SquaredError(),
        weights,
        examples,
        rng.normal(size=128),
        rng,
        {},
    )
    assert (
        update_sizes
        == [
            sum(
                tensor.size
                for name, tensor in weights.items()
                if name.endswith((".weight", ".bias"))
            )
        ]
        * 2
    )


def test_large_batch_uses_chunked_matmuls_and_matches_unbatched_logits(monkeypatch):
    network = NETWORKS["recurrent"]
    rng = np.random.default_rng(14)
    original_matmul = np.matmul
    chunk_sizes = set()
    weights = random_weights(network, rng)
    token_ids = np.tile(TOKEN_IDS, (20, 1))
    unbatched_logits = np.vstack(
        [
            network.forward(ForwardPass(weights), sequence[None], None)
            for sequence in token_ids
        ]
    )

    def matmul_spy(states, recurrent_weights, out):
        chunk_sizes.add(len(states))
        return original_matmul(states, recurrent_weights, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    assert network.forward(ForwardPass(weights), token_ids, None) == pytest.approx(
        unbatched_logits, abs=1e-12
    )
    assert chunk_sizes and max(chunk_sizes) < len(token_ids) / 2
