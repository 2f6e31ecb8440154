"""A small bidirectional GRU (Cho et al., EMNLP 2014) that classifies every byte of a window."""

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its input weights stay zero, so padding leaves a zero hidden state unchanged.
PAD = 0xFF


class ByteGru(NamedTuple):
    """GRU weights. Gate order is reset, update, candidate; direction order is forward, backward."""

    inputs: np.ndarray  # (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes of shape (window, position) to probabilities of shape (position, label, window); 0 on padding."""
        return self._read_out(self._states(_to_input_indices(windows)), windows)

    def _states(
        self, input_indices: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return hidden states of shape (step, direction, window, unit).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.

        Sigmoid gates are applied by dividing by ``1 + exp(-x)``, and ``tanh(x)`` is computed as
        ``2 / (1 + exp(-2x)) - 1``, because ``exp`` is much cheaper. The constant factors are folded into the
        weights, and overflow saturates to the correct limit.
        """
        factors = np.array([-1, -1, -2], self.inputs.dtype)[:, None, None]
        input_weights = self.inputs * factors
        recurrent_weights = self.recurrent * factors[:, None]
        states = np.empty(
            (*input_indices.shape, input_weights.shape[-1]), input_weights.dtype
        )
        state = np.zeros_like(states[0])
        gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        divisors, (reset_divisor, update_divisor, candidate) = gates[:2], gates
        for step_indices, next_state in zip(input_indices, states):
            input_weights.take(step_indices, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent_weights, out=hidden_proj)
            divisors += hidden_proj[:2]
            _one_plus_exp(divisors)
            candidate += np.divide(hidden_proj[2], reset_divisor, out=next_state)
            np.divide(2, _one_plus_exp(candidate), out=candidate)
            candidate -= 1
            if cache is not None:
                cache.append(
                    (state, *(1 / divisors), candidate.copy(), hidden_proj[2] / -2)
                )
            np.subtract(state, candidate, out=next_state)
            next_state /= update_divisor
            state = np.add(next_state, candidate, out=next_state)
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.output @ states.swapaxes(2, 3)
        logits = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PAD) / exp_logits.sum(axis=1))[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

        Each window has one label.
        """
        input_indices = _to_input_indices(windows)
        cache = []
        valid_mask = windows.T != PAD
        states = self._states(input_indices, cache)
        d_logits = self._read_out(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= max(int(valid_mask.sum()), 1)
        d_dir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = d_dir_logits.swapaxes(2, 3) @ self.output

        d_gates = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state_from_next = 0
        for step in reversed(range(len(cache))):
            prev_state, reset, update, candidate, hidden_proj = cache[step]
            d_state = d_state_from_output[step] + d_state_from_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_gates[:, step] = d_hidden_proj = np.array(
                [d_reset, d_update, d_candidate]
            )
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state_from_next = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        units = states.shape[-1]
        flat_indices = (input_indices[..., None] * units + np.arange(units)).ravel()
        d_inputs = np.array(
            [np.bincount(flat_indices, gate.ravel(), 512 * units) for gate in d_gates],
            states.dtype,
        )
        d_inputs = d_inputs.reshape(self.inputs.shape)
        d_inputs[:, PAD::256] = 0
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_dir_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )


def _one_plus_exp(values: np.ndarray) -> np.ndarray:
    """Compute ``1 + exp(values)`` in place."""
    with np.errstate(over="ignore"):
        return np.add(np.exp(values, out=values), 1, out=values)


def _to_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    forward = np.ascontiguousarray(windows.T, np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def init_byte_gru(units: int, num_labels: int, rng: np.random.Generator) -> ByteGru:
    """Initialize a GRU with small random weights and update gates biased toward keeping the previous state."""
    shapes = (
        (3, 512, units),
        (3, 2, units, units),
        (2, num_labels, units),
        (num_labels, 1),
    )
    network = ByteGru(
        *(rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes)
    )
    network.inputs[1] += 1
    network.inputs[:, PAD::256] = 0
    return network


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 48,
) -> ByteGru:
    """Train a GRU on class-balanced batches using Adam, gradient clipping and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = init_byte_gru(units, len(label_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (steps, batch_size), p=1 / label_counts[labels] / len(label_counts)
    )
    for step, batch_indices in enumerate(batches, 1):
        gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        norm = max(
            1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        )
        learning_rate = (
            0.05 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
