"""A GRU network (Cho et al., 2014) that predicts the next *unit* of a sequence.

Units are integer ids, and the ``END`` unit terminates each document. The output is a class-factored
softmax: one over classes of consecutive units, and one within the class. Arrays are laid out with
features first and tokens last, so each time step is a few vectorized operations on long rows.
"""

from __future__ import annotations

import math

import numpy as np

from tierlake.llm.words import counts_to_offsets

END = 0
NUM_CLASSES = 32
UNITS_PER_CLASS = 32
NUM_UNITS = NUM_CLASSES * UNITS_PER_CLASS

# Backpropagation is truncated to this many steps; the hidden state carries over between windows.
BPTT_STEPS = 32

# Avoid powers of two, which would cause cache line conflicts between array rows.
_NUM_STREAMS = 250
_SCORING_BATCH_SIZE = 4000


class Network:
    """A GRU whose parameters are named views of one flat weight vector, which tasks exchange and average."""

    def __init__(self, hidden_size: int, weights: np.ndarray | None = None):
        shapes = [
            (3 * hidden_size, NUM_UNITS),
            (3 * hidden_size, hidden_size),
            (NUM_CLASSES, hidden_size + 1),
            (NUM_CLASSES, UNITS_PER_CLASS, hidden_size + 1),
        ]
        offsets = counts_to_offsets([math.prod(shape) for shape in shapes])
        self.hidden = hidden_size
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        self.inputs, self.recurrent, self.classes, self.members = (
            self.weights[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        )

    @classmethod
    def initial(cls, hidden_size: int, unit_counts: np.ndarray, seed: int) -> Network:
        """Initialize a network that predicts the unigram distribution of ``unit_counts``, which must be positive."""
        network = cls(hidden_size)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.3, network.inputs.shape)
        network.recurrent[:] = rng.normal(
            0, 0.3 / math.sqrt(hidden_size), network.recurrent.shape
        )
        # Bias some update gates toward zero so the hidden state retains long-range context.
        network.inputs[:hidden_size] -= np.linspace(0, 4, hidden_size)[:, None]
        counts = unit_counts.reshape(NUM_CLASSES, UNITS_PER_CLASS)
        network.classes[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each unit's natural log-probability, given the preceding units in its document.

        ``units`` holds concatenated documents of the given ``lengths``. They are scored as a batch,
        one window at a time, and finished documents are dropped from the batch.
        """
        order = np.argsort(-lengths)
        starts = counts_to_offsets(lengths)[order]
        lengths = lengths[order]
        input_ids = np.roll(units, 1)
        log_probs = np.empty(len(units))
        state = np.zeros((self.hidden, len(lengths)), np.float32)
        offset = 0
        while num_active := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset,
                min(
                    offset
                    + max(min(_SCORING_BATCH_SIZE // num_active, 8 * BPTT_STEPS), 1),
                    lengths[0],
                ),
            )[:, None]
            positions = starts[:num_active] + steps
            is_valid = steps < lengths[:num_active]
            states = self._run(
                input_ids.take(positions, mode="clip"), state[:, :num_active]
            )
            targets = units.take(positions.ravel(), mode="clip")
            log_probs[positions[is_valid]] = self._predict(
                states.reshape(self.hidden, -1), targets
            )[0][is_valid.ravel()]
            state, offset = states[:, -1], offset + len(steps)
        return log_probs

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a (steps, streams) window, and the final hidden state."""
        hidden_size = self.hidden
        grads = Network(self.hidden, np.zeros_like(self.weights))
        states = self._run(input_ids, state, cache := [])
        _, grad_output = self._predict(
            states.reshape(hidden_size, -1), targets.ravel(), grads
        )
        grad_output = grad_output.reshape(hidden_size, *targets.shape)
        grad_inputs = np.empty((3 * hidden_size, *targets.shape), self.weights.dtype)
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(targets))):
            prev_state, gates, recurrent_proj, candidate = cache[step]
            update_gate = gates[:hidden_size]
            reset_gate = gates[hidden_size:]
            grad_state = grad_state + grad_output[:, step]
            gated_grad = grad_state * update_gate
            grad_candidate = gated_grad * (1 - candidate * candidate)
            grad_gates = np.concatenate(
                [grad_state * (candidate - prev_state), grad_candidate * recurrent_proj]
            )
            grad_gates *= gates - gates * gates
            (
                grad_inputs[: 2 * hidden_size, step],
                grad_inputs[2 * hidden_size :, step],
            ) = (grad_gates, grad_candidate)
            grad_recurrent = np.concatenate([grad_gates, grad_candidate * reset_gate])
            grads.recurrent += grad_recurrent @ prev_state.T
            grad_state = (
                grad_state - gated_grad + self.recurrent.T @ grad_recurrent
            ) * (input_ids[step] != END)
        order = np.argsort(input_ids.ravel().astype(np.uint16), kind="stable")
        unique_ids, starts = np.unique(input_ids.ravel()[order], return_index=True)
        grads.inputs[:, unique_ids] = np.add.reduceat(
            _take_columns(grad_inputs.reshape(3 * hidden_size, -1), order),
            starts,
            axis=1,
        )
        return grads.weights / targets.size, states[:, -1]

    def _run(
        self, input_ids: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return hidden states of shape (features, steps, streams).

        ``END`` resets a stream's state. If given, ``cache`` collects the activations for the backward pass.
        """
        hidden_size = self.hidden
        states = np.empty((hidden_size, *input_ids.shape), self.weights.dtype)
        is_end = input_ids == END
        for step, (units, has_end) in enumerate(zip(input_ids, is_end.any(axis=1))):
            prev_state = state * ~is_end[step] if has_end else state
            input_proj = _take_columns(self.inputs, units)
            recurrent_proj = self.recurrent @ prev_state
            gates = input_proj[: 2 * hidden_size]
            candidate = input_proj[2 * hidden_size :]
            gates += recurrent_proj[: 2 * hidden_size]
            # Compute the sigmoid via tanh, which is faster.
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[hidden_size:] * recurrent_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            states[:, step] = state = prev_state + gates[:hidden_size] * (
                candidate - prev_state
            )
            if cache is not None:
                cache.append(
                    (prev_state, gates, recurrent_proj[2 * hidden_size :], candidate)
                )
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability.

        If ``grads`` is given, also write the output layer gradients to it and return the hidden state gradients.
        """
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = positions = np.arange(len(order))
        class_ids, member_ids = np.divmod(targets[order], UNITS_PER_CLASS)
        states = np.vstack(
            [_take_columns(states, order), np.ones(len(order), states.dtype)]
        )
        offsets = np.searchsorted(class_ids, np.arange(NUM_CLASSES + 1))
        spans = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
        class_probs = _softmax(self.classes @ states)
        member_probs = _softmax(
            np.hstack(
                [
                    member_weights @ states[:, span]
                    for member_weights, span in zip(self.members, spans)
                ]
            )
        )
        probs = (
            class_probs[class_ids, positions].astype(np.float64)
            * member_probs[member_ids, positions]
        )
        log_probs = np.log(np.maximum(probs, 1e-80))[inverse_order]
        if grads is None:
            return log_probs, None
        class_probs[class_ids, positions] -= 1
        member_probs[member_ids, positions] -= 1
        grads.classes[:] = class_probs @ states.T
        grad_states = self.classes.T @ class_probs
        for member_weights, member_grads, span in zip(
            self.members, grads.members, spans
        ):
            member_grads[:] = member_probs[:, span] @ states[:, span].T
            grad_states[:, span] += member_weights.T @ member_probs[:, span]
        return log_probs, _take_columns(grad_states[:-1], inverse_order)


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, rate: float):
        self.network = Network(network.hidden, network.weights.copy())
        self._rate = rate
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, units: np.ndarray) -> None:
        """Run one training pass over ``END``-terminated documents, split into parallel streams."""
        num_streams = min(max(len(units) // (16 * BPTT_STEPS), 1), _NUM_STREAMS)
        # Pad the last stream by wrapping around to the start of the input.
        positions = (
            np.arange(-(-len(units) // num_streams) * num_streams)
            .reshape(num_streams, -1)
            .T
        )
        input_ids = units.take(positions - 1, mode="wrap")
        targets = units.take(positions, mode="wrap")
        state = np.zeros((self.network.hidden, num_streams), np.float32)
        for batch in zip(
            *(
                np.array_split(array, -(-len(positions) // BPTT_STEPS))
                for array in (input_ids, targets)
            )
        ):
            grads, state = self.network.gradient(*batch, state)
            self._updates += 1
            self._mean += 0.1 * (grads - self._mean)
            self._square += 0.01 * (grads * grads - self._square)
            step_size = (
                self._rate
                * math.sqrt(1 - 0.99**self._updates)
                / (1 - 0.9**self._updates)
            )
            self.network.weights -= (
                step_size * self._mean / (np.sqrt(self._square) + 1e-5)
            )


def _take_columns(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``array[:, indices]`` without the cost of bounds checking. The indices must be valid."""
    return array.take(indices, axis=1, mode="wrap")


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
