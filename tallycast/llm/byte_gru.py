"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Arrays are time-major, ``(step, window, ...)``, so one time step over a batch of windows is a few matrix operations.
Gates and candidate states use softsign, ``x / (1 + |x|)``, which costs a quarter as much as ``tanh`` in NumPy.
"""

from typing import NamedTuple

import numpy as np

PADDING_ID = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """Model weights. The padding token has zero input weights, so it leaves a zero hidden state unchanged."""

    inputs: np.ndarray  # (direction, gate, token, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.3, (2, 3, PADDING_ID + 1, hidden_size))
        inputs[:, _UPDATE] -= 1.5
        inputs[:, :, PADDING_ID] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weight.astype(dtype)
                for weight in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    def probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return ``(label, step, window)`` probabilities for ``(step, window)`` token ids."""
        states = [
            self._states(direction, token_ids[order])[1:]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states)

    def gradients(
        self, token_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "ByteGru":
        """Backpropagate through time the cross-entropy loss, summed over positions with the given weights."""
        caches = [], []
        states = [
            self._states(direction, token_ids[order], caches[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._softmax([state[1:] for state in states])
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= weights
        grads = ByteGru(*map(np.zeros_like, self[:3]), grad_logits.sum(axis=(1, 2)))
        for direction, order in enumerate(_DIRECTIONS):
            grads.outputs[direction] = np.tensordot(
                grad_logits[:, order], states[direction][1:], 2
            )
            grad_output = np.tensordot(
                grad_logits[:, order], self.outputs[direction], (0, 0)
            )
            grad_inputs = self._unroll(
                direction,
                states[direction],
                caches[direction],
                grad_output,
                grads.recurrent[direction],
            )
            sort_indices = np.argsort(token_ids[order], axis=None, kind="stable")
            unique_ids, starts = np.unique(
                token_ids[order].ravel()[sort_indices], return_index=True
            )
            grad_inputs = grad_inputs.reshape(3, token_ids.size, -1).take(
                sort_indices, axis=1
            )
            grads.inputs[direction][:, unique_ids] = np.add.reduceat(
                grad_inputs, starts, axis=1
            )
        grads.inputs[:, :, PADDING_ID] = 0
        return grads

    def _states(
        self, direction: int, token_ids: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the initial zero state followed by the hidden state after each step.

        If ``cache`` is given, the activations needed by the backward pass are appended to it.
        """
        states = np.zeros(
            (len(token_ids) + 1, token_ids.shape[1], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for step, step_ids in enumerate(token_ids):
            state = states[step]
            gates = self.inputs[direction].take(step_ids, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent[direction]
            gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            _softsign_inplace(gates[:_CANDIDATE])
            gates[:_CANDIDATE] += 1
            gates[:_CANDIDATE] *= 0.5
            gates[_CANDIDATE] += gates[_RESET] * hidden_proj[_CANDIDATE]
            _softsign_inplace(gates[_CANDIDATE])
            np.add(
                state,
                (gates[_CANDIDATE] - state) * gates[_UPDATE],
                out=states[step + 1],
            )
            if cache is not None:
                cache.append((*gates, hidden_proj[_CANDIDATE]))
        return states

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        num_steps, num_windows, hidden_size = states[0].shape
        scores, backward_scores = (
            (self.outputs[direction] @ state.reshape(-1, hidden_size).T).reshape(
                -1, num_steps, num_windows
            )
            for direction, state in enumerate(states)
        )
        scores += backward_scores[:, ::-1]
        scores += self.bias[:, None, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def _unroll(
        self,
        direction: int,
        states: np.ndarray,
        cache: list,
        grad_output: np.ndarray,
        grad_recurrent: np.ndarray,
    ) -> np.ndarray:
        """Run the backward pass and return the gradient of each gate's input at each step.

        The gradient of the recurrent weights is accumulated into ``grad_recurrent`` in place.
        """
        grad_inputs = np.empty((3, *grad_output.shape), grad_output.dtype)
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].transpose(0, 2, 1)
        )
        grad_carry = 0
        for step in reversed(range(len(cache))):
            update, reset, candidate, hidden_proj = cache[step]
            grad_state = grad_carry + grad_output[step]
            grad_gates = grad_inputs[:, step]
            grad_gates[_CANDIDATE] = grad_state * update * (1 - np.abs(candidate)) ** 2
            grad_gates[_UPDATE] = (
                grad_state * (candidate - states[step]) * _gate_derivative(update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * _gate_derivative(reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[step].T @ grad_hidden_proj
            grad_carry = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        return grad_inputs


def _softsign_inplace(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
