"""A small character-level CNN over a candidate string and its left and right context.

Character embeddings pass through one convolution with a ReLU. Each filter is pooled separately over
the left context, the candidate and the right context, and a linear layer outputs a margin. Max
pooling detects a single strong local feature, while mean pooling distinguishes a fully random
string from a name with one unusual substring.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

from threadtone.llm.buffers import lengths_to_offsets
from threadtone.llm.calibration import sigmoid

# (left context, candidate, right context)
Example = tuple[str, str, str]

_PARTS = 3
_CHARACTERS = 128
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 24
_STEPS, _BATCH, _LEARNING_RATE = 600, 48, 0.02
_CHARACTERS_PER_SLICE = 4096

# Mean-pooled features are far smaller than max-pooled ones. Scale them so both train equally fast.
_MEAN_WEIGHT = 8

# Parameter shapes, in ``Network`` field order.
SHAPES = (
    (_CHARACTERS, _EMBEDDING),
    (_WIDTH * _EMBEDDING, _FILTERS),
    (_FILTERS,),
    (_PARTS * 2 * _FILTERS,),
    (1,),
)


class Network(NamedTuple):
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict_margins(network: Network, examples: Sequence[Example]) -> np.ndarray:
    """Predict each example's margin, convolving in chunks to support strings of any length."""
    windows, offsets = _windows(examples)
    maxima, sums = np.zeros((2, len(offsets) - 1, _FILTERS))
    for start in range(0, len(windows), _CHARACTERS_PER_SLICE):
        _, hidden = _convolve(network, windows[start : start + _CHARACTERS_PER_SLICE])
        first_part = np.searchsorted(offsets, start, "right") - 1
        parts = slice(first_part, np.searchsorted(offsets, start + len(hidden)))
        starts = np.maximum(offsets[parts] - start, 0)
        maxima[parts] = np.maximum(maxima[parts], np.maximum.reduceat(hidden, starts))
        sums[parts] += np.add.reduceat(hidden, starts)
    return _pool_features(maxima, sums, offsets) @ network.output + network.output_bias


def init_training_state(seed: int) -> np.ndarray:
    """Return the initial weights and Adam's two moment estimates as one flat array."""
    weights = np.concatenate(init_network(np.random.default_rng(seed)), axis=None)
    return np.concatenate([weights, np.zeros(2 * len(weights))])


def train_segment(
    state: np.ndarray,
    examples: Sequence[Example],
    labels: np.ndarray,
    seed: int,
    segment: int,
    n_segments: int,
) -> np.ndarray:
    """Minimise logistic loss with Adam for one segment. Together, segments cover every example."""
    state = state.copy()
    batches = _balanced_batches(labels, np.random.default_rng(seed))
    network, (weights, first_moment, second_moment) = unpack_network(state), np.split(
        state, 3
    )
    for batch_index in np.array_split(np.arange(len(batches)), n_segments)[segment]:
        rows, step = batches[batch_index], batch_index + 1
        gradients = loss_gradients(
            network, [examples[row] for row in rows], labels[rows]
        )
        gradient = np.concatenate(gradients, axis=None)
        learning_rate = _LEARNING_RATE * (1 - batch_index / len(batches))
        learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state


def unpack_network(state: np.ndarray) -> Network:
    """Return the network weights as views into the training state."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return Network(*map(np.reshape, np.split(state, ends), SHAPES))


def init_network(rng: np.random.Generator) -> Network:
    return Network(*(rng.normal(0, 0.15, shape) for shape in SHAPES))


def loss_gradients(
    network: Network, examples: Sequence[Example], labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean logistic loss with respect to each parameter array."""
    windows, offsets = _windows(examples)
    inputs, hidden = _convolve(network, windows)
    maxima, sums = (
        pool.reduceat(hidden, offsets[:-1]) for pool in (np.maximum, np.add)
    )
    pooled = _pool_features(maxima, sums, offsets)
    lengths = np.diff(offsets)
    errors = (sigmoid(pooled @ network.output + network.output_bias) - labels) / len(
        examples
    )

    is_max = hidden == np.repeat(maxima, lengths, axis=0)
    ties = np.add.reduceat(is_max, offsets[:-1], dtype=np.int32)
    grad_max, grad_mean = np.hsplit(
        np.outer(errors, network.output).reshape(len(maxima), -1), 2
    )
    grad_hidden = is_max * np.repeat(grad_max / ties, lengths, axis=0)
    grad_hidden += np.repeat(
        _MEAN_WEIGHT * grad_mean / lengths[:, None], lengths, axis=0
    )
    grad_hidden *= hidden > 0
    grad_inputs = (grad_hidden @ network.kernel.T).reshape(-1, _EMBEDDING)
    grad_embedding = [
        np.bincount(windows.ravel(), grad, _CHARACTERS) for grad in grad_inputs.T
    ]
    return Network(
        embedding=np.column_stack(grad_embedding),
        kernel=inputs.T @ grad_hidden,
        kernel_bias=grad_hidden.sum(axis=0),
        output=errors @ pooled,
        output_bias=errors.sum(keepdims=True),
    )


def _balanced_batches(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return class-balanced batches of row indices. Each class is exhausted before rows repeat."""
    classes = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    half_batch = _BATCH // 2
    n_samples = half_batch * max(_STEPS, ceil(max(map(len, classes)) / half_batch))
    shuffled_rows = [
        np.concatenate(
            [rng.permutation(rows) for _ in range(ceil(n_samples / len(rows)))]
        )
        for rows in classes
    ]
    return np.hstack(
        [rows[:n_samples].reshape(-1, half_batch) for rows in shuffled_rows]
    )


def _windows(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the window centred on each character and part offsets. Padding separates examples."""
    padding = "\0" * (_WIDTH // 2)
    parts = [
        part
        for left_context, candidate, right_context in examples
        for part in (padding + left_context, candidate, right_context + padding)
    ]
    encoded = f"{padding}{''.join(parts)}{padding}".encode("ascii", "replace")
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(encoded, np.uint8), _WIDTH
    )
    return windows, lengths_to_offsets(np.array([len(part) for part in parts]))


def _convolve(network: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    return inputs, np.maximum(inputs @ network.kernel + network.kernel_bias, 0)


def _pool_features(
    maxima: np.ndarray, sums: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    means = sums / np.diff(offsets)[:, None]
    return np.hstack([maxima, _MEAN_WEIGHT * means]).reshape(-1, _PARTS * 2 * _FILTERS)
