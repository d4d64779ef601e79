"""Reference network implementations that score one text at a time, used to verify the batched versions."""

import numpy as np


def apply_linear(layer, x):
    """Apply a linear layer stored as one row per output, with the weights followed by the bias."""
    return layer @ np.append(x, 1)


def cnn_scores(layers, vectors):
    pooled = []
    for kernel_size in (3, 4, 5):
        padded = np.pad(vectors, ((kernel_size // 2, kernel_size // 2), (0, 0)))
        outputs = [
            apply_linear(
                layers[f"conv{kernel_size}"], padded[start : start + kernel_size]
            )
            for start in range(len(padded) - kernel_size + 1)
        ]
        pooled.append(np.max(outputs, axis=0).clip(0))
    return apply_linear(layers["output"], pooled)


def bilstm_scores(layers, vectors):
    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    final_states = []
    for direction, sequence in (("forward", vectors), ("backward", vectors[::-1])):
        h = c = np.zeros(len(layers[direction]) // 4)
        for vector in sequence:
            i, f, g, o = np.split(
                apply_linear(layers[direction], np.append(vector, h)), 4
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
        final_states.append(h)
    return apply_linear(layers["output"], final_states)
