"""NumPy implementation of a ReLU network and SGD, run by tasks on blocks of records."""

import math
from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vigilmesh.domain import BATCH_SIZE


def tensor_sizes(layers: Sequence[int]) -> list[int]:
    """Return the weight count followed by the bias count for each layer."""
    return [size for n_in, n_out in pairwise(layers) for size in (n_out * n_in, n_out)]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length arrays as a matrix; nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True, eq=False)
class Network:
    """Layer widths and a flat parameter vector: per layer, row-major weights, then biases.

    All arithmetic uses the dtype of that vector.
    """

    layers: tuple[int, ...]
    params: np.ndarray

    @classmethod
    def zeros(cls, layers: Sequence[int]) -> "Network":
        return cls(tuple(layers), np.zeros(sum(tensor_sizes(layers))))

    @classmethod
    def random(cls, layers: Sequence[int], seed: int) -> "Network":
        """Initialise each layer's parameters uniformly within +/- 1/sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        layer_params = [
            rng.uniform(-1, 1, n_out * (n_in + 1)) / math.sqrt(n_in)
            for n_in, n_out in pairwise(layers)
        ]
        return cls(tuple(layers), np.concatenate(layer_params))

    def tensors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases as views of ``params``."""
        parts = np.split(self.params, np.cumsum(tensor_sizes(self.layers))[:-1])
        return [
            (weights.reshape(len(bias), -1), bias)
            for weights, bias in zip(parts[::2], parts[1::2])
        ]

    def logits(self, features: np.ndarray) -> np.ndarray:
        *hidden_layers, (output_weights, output_bias) = self.tensors()
        activations = features.astype(self.params.dtype)
        for weights, bias in hidden_layers:
            activations = np.maximum(activations @ weights.T + bias, 0)
        return activations @ output_weights.T + output_bias

    def gradient_sum(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the cross-entropy loss summed over the records."""
        workspace = Workspace(self, len(labels))
        targets = np.eye(self.layers[-1])[:, labels]
        inputs = np.column_stack([features, np.ones(len(labels))]).T
        gradient = np.empty_like(self.params)
        gradient[workspace.order] = workspace.gradient(
            inputs, targets, 1.0, np.empty(targets.shape)
        )
        return gradient


@dataclass(frozen=True)
class SgdConfig:
    """Mini-batch gradient descent with momentum on the (weighted) mean cross-entropy.

    Gradients are clipped to an L2 norm of ``max_gradient_norm``.
    """

    epochs: int = 3
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.01
    momentum: float = 0.9
    class_weights: tuple[float, ...] | None = None
    max_gradient_norm: float = math.inf

    def step(
        self, params: np.ndarray, velocity: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Update the velocity and parameters in place, for a single network or one per row."""
        if self.max_gradient_norm < math.inf:
            norm = np.sqrt(np.vecdot(gradient, gradient), dtype=np.float64)[..., None]
            gradient = gradient / np.fmax(norm / self.max_gradient_norm, 1).astype(
                gradient.dtype
            )
        velocity *= self.momentum
        velocity += gradient
        params -= self.learning_rate * velocity

    def sweep(
        self,
        network: Network,
        velocity: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
    ) -> float:
        """Take one step per batch, in record order, updating ``network`` and ``velocity`` in place.

        Returns the sum of the batch losses, each computed before its step.
        """
        dtype = network.params.dtype
        inputs = self._batches(np.column_stack([features, np.ones(len(labels), dtype)]))
        targets = self._batches(self.class_targets(network)[labels])
        targets /= targets.sum(axis=(1, 2), keepdims=True)

        workspace = Workspace(network, self.batch_size)
        workspace_velocity = velocity[workspace.order]
        loss = self.take_steps(
            workspace, workspace_velocity, inputs.astype(dtype, copy=False), targets
        )
        network.params[workspace.order], velocity[workspace.order] = (
            workspace.params,
            workspace_velocity,
        )
        return float(loss)

    def class_targets(self, network: Network) -> np.ndarray:
        """Return a one-hot target row for each class, scaled by its class weight."""
        weights = self.class_weights or [1.0] * network.layers[-1]
        return np.diag(weights).astype(network.params.dtype)

    def take_steps(
        self,
        workspace: "Workspace",
        velocity: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Take one step per batch along axis 0 and return each network's summed batch losses."""
        logits = np.empty_like(targets)
        for batch in zip(inputs, targets, targets.sum(axis=-2), logits):
            self.step(workspace.params, velocity, workspace.gradient(*batch))
        logits -= np.log(np.exp(logits).sum(axis=-2, keepdims=True))
        return -(targets * logits).sum(axis=(0, -2, -1), dtype=np.float64)

    def _batches(self, rows: np.ndarray) -> np.ndarray:
        """Split rows into batches with a column per record; the last is padded at zero weight."""
        padded = np.pad(rows, ((0, -len(rows) % self.batch_size), (0, 0)))
        return (
            padded.reshape(-1, self.batch_size, rows.shape[1]).transpose(0, 2, 1).copy()
        )


class Workspace:
    """A copy of a network, laid out to minimise the number of NumPy calls per step.

    Each layer's biases are the last column of its matrix, and its input ends in a row of ones.
    ``order`` maps each workspace parameter to its index in ``Network.params``. If ``copies`` is
    set, all arrays get an extra leading axis, and the calls are vectorised across the copies.
    """

    def __init__(self, network: Network, batch_size: int, copies: int | None = None):
        param_indices = Network(
            network.layers, np.arange(len(network.params))
        ).tensors()
        layers = [np.column_stack(tensors) for tensors in param_indices]
        layer_ends = np.cumsum([layer.size for layer in layers])
        leading_shape = () if copies is None else (copies,)
        self.order = np.concatenate(layers, axis=None)
        self.params = np.tile(network.params[self.order], (*leading_shape, 1))
        self._gradient = np.empty_like(self.params)
        self._matrices, self._slopes = (
            [
                part.reshape(leading_shape + layer.shape)
                for part, layer in zip(np.split(vector, layer_ends, axis=-1), layers)
            ]
            for vector in (self.params, self._gradient)
        )
        self._hidden = [
            np.ones((*leading_shape, width + 1, batch_size), self.params.dtype)
            for width in network.layers[1:-1]
        ]
        # np.maximum is several times faster against an array than against a scalar.
        self._zeros = [np.zeros_like(activations) for activations in self._hidden]

    def first(self, copies: int) -> "Workspace":
        """Return a view of the first ``copies`` networks."""
        view = copy(self)
        view.params, view._gradient = self.params[:copies], self._gradient[:copies]
        view._matrices, view._slopes, view._hidden, view._zeros = (
            [layer[:copies] for layer in layers]
            for layers in (self._matrices, self._slopes, self._hidden, self._zeros)
        )
        return view

    def gradient(
        self,
        batch: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray | float,
        logits: np.ndarray,
    ) -> np.ndarray:
        """Return the batch loss gradient and fill ``logits`` with scores minus each record's max.

        ``sample_weights`` holds each record's loss weight; ``targets`` is one-hot, scaled by it.
        """
        matmul = np.ndarray.dot if batch.ndim == 2 else np.matmul
        inputs = [batch, *self._hidden]
        for matrix, layer_input, layer_output, zeros in zip(
            self._matrices, inputs, self._hidden, self._zeros
        ):
            matmul(matrix, layer_input, out=layer_output[..., :-1, :])
            np.maximum(layer_output, zeros, out=layer_output)
        matmul(self._matrices[-1], inputs[-1], out=logits)
        logits -= np.maximum.reduce(logits, axis=-2, keepdims=True)
        error = np.exp(logits)
        error *= (sample_weights / np.add.reduce(error, axis=-2))[..., None, :]
        error -= targets
        for layer_index in range(len(inputs) - 1, 0, -1):
            matmul(error, inputs[layer_index].mT, out=self._slopes[layer_index])
            error = matmul(self._matrices[layer_index].mT, error)
            error *= inputs[layer_index] > 0.0
            error = error[..., :-1, :]
        matmul(error, batch.mT, out=self._slopes[0])
        return self._gradient
