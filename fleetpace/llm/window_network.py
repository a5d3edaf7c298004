"""A small feed-forward network that predicts the class of a masked word from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np

# Tiles of this many examples fit in the CPU cache, and BLAS multiplies them without repacking the operands.
_TILE_WIDTH = 64
_CACHE_LINE_BYTES = 64


def _as_column_tiles(matrix: np.ndarray) -> np.ndarray:
    """View a matrix with one column per example as fixed-width tiles, or as one tile if it does not divide evenly."""
    return (
        matrix[None]
        if matrix.shape[1] % _TILE_WIDTH
        else matrix.reshape(len(matrix), -1, _TILE_WIDTH).swapaxes(0, 1)
    )


class _BufferPool:
    """Buffers that are reused across batches. Each is cache-line aligned, which NumPy does not guarantee."""

    def __init__(self):
        self._buffers: dict[str, np.ndarray] = {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        """Return a buffer that is valid until the same name is requested again."""
        if name not in self._buffers or self._buffers[name].shape != shape:
            buffer = np.zeros(math.prod(shape) + _CACHE_LINE_BYTES, np.float32)
            aligned = buffer[
                -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :
            ]
            self._buffers[name] = aligned[: math.prod(shape)].reshape(shape)
        return self._buffers[name]

    def padded(self, name: str, num_rows: int, batch_size: int) -> np.ndarray:
        """Return a matrix padded with trailing zero columns so that its rows map to different cache sets."""
        matrix = self.array(
            name,
            num_rows,
            batch_size + (0 if batch_size % _TILE_WIDTH else _CACHE_LINE_BYTES // 4),
        )
        matrix[:, batch_size:] = 0
        return matrix


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: embeddings of ``reach`` words per side, one ReLU layer, and a softmax over the classes."""

    inputs: int
    classes: int
    reach: int = 2
    embedding: int = 16
    hidden: int = 48

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings, the hidden weights and biases, and the output weights with their biases."""
        window_dim = 2 * self.reach * self.embedding
        return [
            (self.inputs, self.embedding),
            (self.hidden, window_dim),
            (self.hidden, 1),
            (self.classes, self.hidden + 1),
        ]

    def initial_parameters(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the class priors regardless of context."""
        num_parameters = sum(map(math.prod, self.layers))
        network = WindowNetwork(
            self, np.random.default_rng(seed).normal(0, 0.15, num_parameters)
        )
        network.hidden_bias[:], network.output[:], network.output[:, -1] = (
            0.1,
            0,
            np.log(class_priors),
        )
        return network.parameters


class WindowNetwork:
    """A network whose layers are views of one flat ``parameters`` vector, for easy updates, transfer and averaging."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        flat_layers = np.split(
            self.parameters,
            np.cumsum([math.prod(layer) for layer in shape.layers])[:-1],
        )
        self.embeddings, self.hidden, self.hidden_bias, self.output = map(
            np.reshape, flat_layers, shape.layers
        )
        # Scatter-add has a per-element cost, so pack each pair of floats into one complex number.
        self._cell_type = np.float32 if shape.embedding % 2 else np.complex64
        packed = self.embeddings.view(self._cell_type)
        self._embedding_cells = np.arange(packed.size).reshape(packed.shape)
        self._work = _BufferPool()

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return embedded windows (row per example), and padded activations and logits <= 0 (column per example)."""
        pool, batch_size = self._work, len(contexts)
        embedded = pool.array("windows", *contexts.shape, self.embeddings.shape[1])
        windows = self.embeddings.take(
            contexts, axis=0, out=embedded, mode="wrap"
        ).reshape(batch_size, -1)
        activations = pool.padded("activations", len(self.hidden) + 1, batch_size)
        # Fix the last activation at 1 to fold the output biases into the matrix multiplications.
        activations[-1] = 1
        np.matmul(self.hidden, windows.T, out=activations[:-1, :batch_size])
        activations[:-1] += self.hidden_bias
        np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        logits = pool.padded("logits", len(self.output), batch_size)
        np.matmul(
            self.output,
            _as_column_tiles(activations[:, :batch_size]),
            out=_as_column_tiles(logits[:, :batch_size]),
        )
        logits -= logits.max(axis=0)
        return windows, activations, logits

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its row of context token ids."""
        logits = self._forward(contexts)[2]
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0)[: len(targets)]
        )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as ``parameters``."""
        pool, batch_size = self._work, len(targets)
        windows, activations, logits = self._forward(contexts)
        # Leave the softmax unnormalised and apply the normalisation to the two much smaller matrices instead.
        exp_sums = np.exp(logits, out=logits).sum(axis=0)
        grad_output = logits[:, :batch_size]
        grad_output[targets, np.arange(batch_size)] -= exp_sums[:batch_size]
        scale = 1 / (exp_sums * batch_size)
        padded_grad = pool.padded("at_hidden", len(self.hidden), batch_size)
        grad_hidden = padded_grad[:, :batch_size]
        np.matmul(
            self.output[:, :-1].T,
            _as_column_tiles(grad_output),
            out=_as_column_tiles(grad_hidden),
        )
        padded_grad *= activations[:-1] > 0
        padded_grad *= scale
        activations *= scale
        layer_grads = (
            grad_hidden @ windows,
            grad_hidden.sum(axis=1),
            grad_output @ activations[:, :batch_size].T,
        )

        grad_windows = np.matmul(
            _as_column_tiles(grad_hidden).mT,
            self.hidden,
            out=_as_column_tiles(windows.T).mT,
        )
        grad_embeddings = np.zeros(self.embeddings.size, np.float32)
        indices = self._embedding_cells.take(contexts, axis=0)
        np.add.at(
            grad_embeddings.view(self._cell_type),
            indices.ravel(),
            grad_windows.ravel().view(self._cell_type),
        )
        return np.concatenate(
            [grad_embeddings, *(grad.ravel() for grad in layer_grads)]
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given parameters in place."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The offset keeps the moments of unused embeddings from decaying into subnormal numbers, which are slow.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        rate = self._rate * math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        self._parameters -= rate * self._mean / (np.sqrt(self._square) + 1e-7)
