"""NumPy forward and backward passes of the recurrent network, run on batches of windows in Spark tasks.

A gated recurrent unit (Cho et al. 2014) with hard-sigmoid gates processes the window. Its final
hidden state passes through a ReLU layer to a single linear output. Weights are stored as one flat
vector, which makes them easy to send to tasks, average and persist.

Batches have shape ``(step, feature, window)``, so that each gate is contiguous in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GRU_UNITS = 16
HIDDEN_UNITS = 8
DROPOUT_RATE = 0.1

# The hard-sigmoid gate activation is min(1, max(0, slope * v + offset)).
GATE_SLOPE = 0.2
GATE_OFFSET = 0.5

# Adam's decay rates and the term that keeps its denominator positive (Kingma and Ba 2015).
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

# Weight matrices in storage order; -1 is the input width.
WEIGHT_SHAPES = {
    "gru_kernel": (-1, 3 * GRU_UNITS),
    "gru_recurrent": (GRU_UNITS, 3 * GRU_UNITS),
    "gru_bias": (3 * GRU_UNITS,),
    "dense_kernel": (GRU_UNITS, HIDDEN_UNITS),
    "dense_bias": (HIDDEN_UNITS,),
    "output_kernel": (HIDDEN_UNITS,),
    "output_bias": (1,),
}

# Row indices into a time step's activations and its frame (input buffer, see _StepBuffers).
_UPDATE, _RESET, _CANDIDATE = (
    slice(i * GRU_UNITS, (i + 1) * GRU_UNITS) for i in range(3)
)
_GATE_SLICE = slice(0, 2 * GRU_UNITS)
_STATE = slice(0, GRU_UNITS)
_INPUTS = slice(GRU_UNITS, -GRU_UNITS - 1)
_ONE = -GRU_UNITS - 1

_CACHE_LINE_BYTES = 64


def unpack_weights(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Return named weight matrices as views of a flat weight vector or a stack of such vectors."""
    views, end = {}, weights.shape[-1]
    for name, shape in reversed(WEIGHT_SHAPES.items()):
        start = 0 if -1 in shape else end - math.prod(shape)
        views[name] = weights[..., start:end].reshape(*weights.shape[:-1], *shape)
        end = start
    return views


def initialize_weights(input_width: int, seed: int) -> np.ndarray:
    """Initialize Glorot-uniform kernels and hidden bias, an orthogonal recurrent kernel, and other biases to zero."""
    rng = np.random.default_rng(seed)

    def glorot_uniform(fan_in: int, fan_out: int, count: int) -> np.ndarray:
        return rng.uniform(-1, 1, count) * math.sqrt(6 / (fan_in + fan_out))

    q, r = np.linalg.qr(rng.normal(size=(3 * GRU_UNITS, GRU_UNITS)))
    return np.concatenate(
        [
            glorot_uniform(input_width, 3 * GRU_UNITS, input_width * 3 * GRU_UNITS),
            (q * np.sign(np.diag(r))).T.ravel(),
            np.zeros(3 * GRU_UNITS),
            glorot_uniform(GRU_UNITS, HIDDEN_UNITS, GRU_UNITS * HIDDEN_UNITS),
            glorot_uniform(HIDDEN_UNITS, HIDDEN_UNITS, HIDDEN_UNITS),
            glorot_uniform(HIDDEN_UNITS, 1, HIDDEN_UNITS),
            np.zeros(1),
        ]
    )


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses do not span two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)


def _frames(
    num_frames: int, input_width: int, batch_shape: tuple[int, ...], dtype: np.dtype
) -> np.ndarray:
    frames = _allocate_aligned(
        (num_frames, input_width + 1 + 2 * GRU_UNITS, *batch_shape), dtype
    )
    frames[0, _STATE] = 0
    frames[:, _ONE] = 1
    return frames


def _stack_by_network(array: np.ndarray) -> np.ndarray:
    """View ``(feature, network, window)`` as one matrix per network. A single network's 2-D array is unchanged."""
    return array.swapaxes(0, -2)


def _build_cell_matrices(
    params: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Fuse the GRU weights so that the gates and the candidate state each take one matrix multiplication."""
    kernel = params["gru_kernel"]
    recurrent = params["gru_recurrent"]
    bias = params["gru_bias"][..., None, :]
    gate_weights = (
        np.concatenate([recurrent, kernel, bias], axis=-2)[..., _GATE_SLICE].mT
        * GATE_SLOPE
    )
    gate_weights[..., -1] += GATE_OFFSET
    return (
        gate_weights,
        np.concatenate([kernel, bias, recurrent], axis=-2)[..., _CANDIDATE].mT,
    )


class _StepBuffers:
    """Views into one time step's input buffer (its *frame*) and activations.

    A frame's rows hold the hidden state, the inputs, a constant 1 for the biases, and the reset-gated state.
    The gates read all but the last of these sections; the candidate reads all but the first.
    """

    def __init__(
        self, frame: np.ndarray, activations: np.ndarray, next_state: np.ndarray
    ) -> None:
        self.state = frame[_STATE]
        self.gated = frame[-GRU_UNITS:]
        self.next_state = next_state
        self.gates = activations[_GATE_SLICE]
        self.candidate = activations[_CANDIDATE]
        self.update = activations[_UPDATE]
        self.reset = activations[_RESET]
        self.gate_inputs = _stack_by_network(frame[:-GRU_UNITS])
        self.candidate_inputs = _stack_by_network(frame[GRU_UNITS:])
        self.gate_sums, self.candidate_sums = _stack_by_network(
            self.gates
        ), _stack_by_network(self.candidate)
        self._limits = np.zeros((), frame.dtype), np.ones((), frame.dtype)

    def run(self, gate_weights: np.ndarray, candidate_weights: np.ndarray) -> None:
        """Compute the gates and the candidate state, and write the new hidden state to ``next_state``."""
        np.matmul(gate_weights, self.gate_inputs, out=self.gate_sums)
        self.gates.clip(*self._limits, out=self.gates)
        np.multiply(self.reset, self.state, out=self.gated)
        np.matmul(candidate_weights, self.candidate_inputs, out=self.candidate_sums)
        np.subtract(
            self.state, np.tanh(self.candidate, out=self.candidate), out=self.next_state
        )
        self.next_state *= self.update
        self.next_state += self.candidate


def _apply_output_layers(
    params: dict[str, np.ndarray], state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(
        params["dense_kernel"].mT @ state + params["dense_bias"][..., None], 0
    )
    return (
        hidden,
        (params["output_kernel"][..., None, :] @ hidden)[..., 0, :]
        + params["output_bias"],
    )


def predict(weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Return the network's prediction for each window in a batch."""
    params, (_, input_width, batch_size) = unpack_weights(weights), batch.shape
    frame = _frames(1, input_width, (batch_size,), weights.dtype)[0]
    cell_matrices = _build_cell_matrices(params)
    step = _StepBuffers(
        frame,
        _allocate_aligned((3 * GRU_UNITS, batch_size), weights.dtype),
        frame[_STATE],
    )
    for inputs in batch:
        frame[_INPUTS] = inputs
        step.run(*cell_matrices)
    return _apply_output_layers(params, step.state)[1]


class GradientWorkspace:
    """Preallocated buffers for computing the gradients of several networks at once, reused across batches.

    Minibatches are so small that NumPy call overhead costs as much as the arithmetic, so calls are vectorized
    across networks. Each network has its own weights and windows, and its result is independent of the others.

    Attributes:
        blocks: the input buffer of each network, to be filled before calling ``gradients``.
    """

    def __init__(self, shape: tuple[int, int, int, int], dtype: np.dtype) -> None:
        num_networks, num_steps, input_width, batch_size = shape
        self._frames = _frames(
            num_steps + 1, input_width, (num_networks, batch_size), dtype
        )
        self._activations = _allocate_aligned(
            (num_steps, 3 * GRU_UNITS, num_networks, batch_size), dtype
        )
        self._steps = list(
            map(_StepBuffers, self._frames, self._activations, self._frames[1:, _STATE])
        )
        self._spare = _allocate_aligned((3, GRU_UNITS, num_networks, batch_size), dtype)
        self._unsaturated = _allocate_aligned(
            (2 * GRU_UNITS, num_networks, batch_size), dtype
        )
        self._of_gates = _allocate_aligned(
            (num_steps, num_networks, GRU_UNITS + input_width + 1, 2 * GRU_UNITS), dtype
        )
        self._of_candidate = _allocate_aligned(
            (num_steps, num_networks, GRU_UNITS + input_width + 1, GRU_UNITS), dtype
        )
        self.blocks = np.moveaxis(self._frames[:-1, _INPUTS], 2, 0)

    def gradients(
        self,
        weights: np.ndarray,
        targets: np.ndarray,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute ``squared_error_gradient`` for all networks; arguments and results have one entry per network."""
        params = unpack_weights(weights)
        flat_grads = np.empty(weights.shape, weights.dtype)
        grads = unpack_weights(flat_grads)

        gate_weights, candidate_weights = _build_cell_matrices(params)
        for step in self._steps:
            step.run(gate_weights, candidate_weights)
        final_state = np.multiply(
            _stack_by_network(self._frames[-1, _STATE]), dropout_mask, order="C"
        )
        hidden, outputs = _apply_output_layers(params, final_state)
        errors = outputs - targets

        d_output = 2 * errors
        d_hidden = params["output_kernel"][..., None] * d_output[:, None] * (hidden > 0)
        grads["output_bias"][:] = d_output.sum(axis=-1, keepdims=True)
        grads["output_kernel"][:] = (hidden @ d_output[..., None])[..., 0]
        grads["dense_bias"][:] = d_hidden.sum(axis=-1)
        grads["dense_kernel"][:] = final_state @ d_hidden.mT

        self._go_back(
            (params["dense_kernel"] @ d_hidden) * dropout_mask,
            gate_weights[..., _STATE].mT,
            candidate_weights[..., -GRU_UNITS:].mT,
        )
        gate_grads = self._of_gates.sum(axis=0) * GATE_SLOPE
        candidate_grads = self._of_candidate.sum(axis=0)
        kernel_bias_grads = np.concatenate(
            [gate_grads[:, GRU_UNITS:], candidate_grads[:, :-GRU_UNITS]], axis=-1
        )
        grads["gru_kernel"][:], grads["gru_bias"][:] = (
            kernel_bias_grads[:, :-1],
            kernel_bias_grads[:, -1],
        )
        grads["gru_recurrent"][:] = np.concatenate(
            [gate_grads[:, _STATE], candidate_grads[:, -GRU_UNITS:]], axis=-1
        )

        input_kernel = np.concatenate(
            [gate_weights[..., GRU_UNITS:-1].mT, candidate_weights[..., :_ONE].mT],
            axis=-1,
        )
        return (
            np.vecdot(errors, errors),
            flat_grads,
            input_kernel @ _stack_by_network(self._activations.sum(axis=0)),
        )

    def _go_back(
        self,
        d_final_state: np.ndarray,
        gate_recurrent: np.ndarray,
        candidate_recurrent: np.ndarray,
    ) -> None:
        """Backpropagate through time, overwriting each activation with the gradient of its pre-activation.

        Each step's contribution to the weight gradients is computed immediately, while its frame is in the CPU cache.
        """
        (d_state, d_gated, d_carry), unsaturated = self._spare, self._unsaturated
        d_state_stacked = _stack_by_network(d_state)
        d_gated_stacked = _stack_by_network(d_gated)
        d_state_stacked[:] = d_final_state
        for step, gate_grads, candidate_grads in zip(
            self._steps[::-1], self._of_gates[::-1], self._of_candidate[::-1]
        ):
            state = step.state
            gates = step.gates
            update = step.update
            reset = step.reset
            candidate = step.candidate
            unsaturated[:] = (gates > 0) & (gates < 1)
            np.multiply(d_state, update, out=d_carry)
            np.subtract(state, candidate, out=update)
            update *= d_state
            d_state -= d_carry
            np.subtract(1, np.square(candidate, out=candidate), out=candidate)
            candidate *= d_state
            np.matmul(candidate_recurrent, step.candidate_sums, out=d_gated_stacked)
            reset *= d_gated
            d_carry += reset
            np.multiply(d_gated, state, out=reset)
            gates *= unsaturated
            np.matmul(gate_recurrent, step.gate_sums, out=d_state_stacked)
            d_state += d_carry
            np.matmul(step.gate_inputs, step.gate_sums.mT, out=gate_grads)
            np.matmul(
                step.candidate_inputs, step.candidate_sums.mT, out=candidate_grads
            )


def squared_error_gradient(
    weights: np.ndarray,
    batch: np.ndarray,
    targets: np.ndarray,
    dropout_mask: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the batch's sum of squared errors, its weight gradient and its input gradient.

    The input gradient has one column per window. It is taken with respect to an input shared by all
    time steps of that window, such as its embedding. ``dropout_mask`` is applied to the final hidden
    state. The derivative at non-differentiable points is taken to be 0.
    """
    workspace = GradientWorkspace((1, *batch.shape), weights.dtype)
    workspace.blocks[0] = batch
    (squared_error,), (weight_grads,), (input_grads,) = workspace.gradients(
        weights[None], targets, dropout_mask
    )
    return float(squared_error), weight_grads, input_grads


@dataclass
class Adam:
    """Adam optimizer state: the parameters and their two moment estimates, stacked along the first axis."""

    state: np.ndarray

    @classmethod
    def starting_at(cls, values: np.ndarray) -> Adam:
        return cls(np.stack([values, np.zeros_like(values), np.zeros_like(values)]))

    @property
    def values(self) -> np.ndarray:
        return self.state[0]

    def update(self, gradient: np.ndarray, step: int, rate: float) -> None:
        """Apply one Adam update in place. ``step`` is 1-based and ``rate`` is the learning rate."""
        values, first_moment, second_moment = self.state
        first_moment += (1 - BETA_1) * (gradient - first_moment)
        second_moment += (1 - BETA_2) * (gradient * gradient - second_moment)
        values -= (
            rate
            * (first_moment / (1 - BETA_1**step))
            / (np.sqrt(second_moment / (1 - BETA_2**step)) + EPSILON)
        )
