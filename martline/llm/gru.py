"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling."""

from dataclasses import dataclass

import numpy as np

# Padding byte for a text's last window. It never occurs in UTF-8 and leaves the hidden state unchanged.
PAD = 0xFF
RESET, UPDATE, CANDIDATE = range(3)


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU, vectorised over both directions and all windows in a batch.

    ``windows`` is a byte array of shape (position, window). The weight shapes are:
    ``inputs`` (gate, direction * byte, unit), ``recurrent`` (gate, direction, unit, unit),
    ``outputs`` (direction, label, unit) and ``bias`` (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_labels: int, units: int, rng: np.random.Generator
    ) -> "ByteGru":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = init_weights(0.2, 3, 2 * 256, units)
        inputs[UPDATE] -= np.linspace(0, 3, units, dtype=np.float32)
        inputs[UPDATE, PAD::256] = -1e4
        recurrent = init_weights(0.5 / units**0.5, 3, 2, units, units)
        return cls(
            inputs,
            recurrent,
            init_weights(0.2, 2, n_labels, units),
            init_weights(0, n_labels, 1),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(
        self, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return probabilities of shape (position, label, window). If given, ``cache`` collects the
        activations needed for backpropagation."""
        seq_len, batch_size = windows.shape
        state = np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)
        direction_logits = np.empty(
            (seq_len, 2, len(self.bias), batch_size), self.inputs.dtype
        )
        for input_ids, step_logits in zip(
            _bidirectional_indices(windows), direction_logits
        ):
            gates = self.inputs.take(input_ids, axis=1)
            state_proj = state @ self.recurrent
            sigmoid_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            sigmoid_gates += state_proj[:CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[RESET] * state_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[UPDATE]
            state += prev_state
            np.matmul(self.outputs, state.swapaxes(1, 2), out=step_logits)
            if cache is not None:
                cache.append((prev_state, gates, state_proj[CANDIDATE], state))
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over non-padding bytes, using backpropagation
        through time."""
        cache, valid_mask = [], windows != PAD
        d_logits = self.probabilities(windows, cache)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_logits = d_logits.swapaxes(2, 3) @ self.outputs

        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_gates = np.empty((3, *d_state_from_logits.shape), d_state_from_logits.dtype)
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, (reset, update, candidate), candidate_proj, state = cache[step]
            d_outputs += d_logits[step] @ state
            d_state = d_state + d_state_from_logits[step]
            d_gate = d_gates[:, step]
            d_gate[CANDIDATE] = d_state * update * (1 - candidate * candidate)
            d_gate[UPDATE] = (
                d_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            d_gate[RESET] = d_gate[CANDIDATE] * candidate_proj * 2 * reset * (1 - reset)
            d_state_proj = d_gate.copy()
            d_state_proj[CANDIDATE] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_state_proj
            d_state = d_state * (1 - update) + (
                d_state_proj @ recurrent_transposed
            ).sum(axis=0)

        input_ids = _bidirectional_indices(windows).ravel()
        order = np.argsort(input_ids, kind="stable")
        unique_ids, starts = np.unique(input_ids[order], return_index=True)
        grads_by_id = np.split(
            d_gates.reshape(3, len(input_ids), -1)[:, order], starts[1:], axis=1
        )
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[:, unique_ids] = np.stack(
            [grads.sum(axis=1) for grads in grads_by_id], axis=1
        )
        return [
            d_inputs,
            d_recurrent,
            d_outputs,
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        ]


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return lookup indices into ``inputs``, with shape (step, direction, window)."""
    input_ids = windows.astype(np.int16)
    return np.stack([input_ids, input_ids[::-1] + 256], axis=1)
