"""A bidirectional LSTM with a linear-chain CRF output layer, including gradients, in NumPy.

See Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). Sequences of
equal length are processed as a batch. Time is the first axis of an array and the batch is the last.
Both directions are computed together at each time step.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Score differences between two windows up to this size are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-2


@dataclass(frozen=True)
class LstmCrf:
    """Model weights. `transitions[a, b]` is the score of tag b following a, and may be -inf."""

    embedding: np.ndarray  # features x symbols
    gates: np.ndarray  # 2 directions x (4 * hidden) x (hidden + features + 1)
    readout: np.ndarray  # 2 directions x tags x hidden
    bias: np.ndarray  # tags x 1
    transitions: np.ndarray  # tags x tags

    @classmethod
    def untrained(
        cls,
        embedding: np.ndarray,
        hidden_size: int,
        allowed: np.ndarray,
        rng: np.random.Generator,
    ) -> "LstmCrf":
        input_size = hidden_size + len(embedding) + 1
        num_tags = len(allowed)
        gates = rng.normal(
            0, 0.5 / np.sqrt(input_size), (2, 4 * hidden_size, input_size)
        )
        gates[:, hidden_size : 2 * hidden_size, -1] = 0.5
        readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_tags, hidden_size))
        weights = (
            embedding,
            gates,
            readout,
            np.zeros((num_tags, 1)),
            np.where(allowed, 0, -np.inf),
        )
        return cls(*(values.astype(embedding.dtype) for values in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.readout, self.bias, self.transitions]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position, shaped time x tags x batch."""
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for t, (_, _, hidden) in enumerate(self._steps(symbols)):
            forward, backward = self.readout @ hidden
            scores[t] += forward
            scores[~t] += backward
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list]:
        """Return the negative log likelihood of `tags` and its gradients, in `parameters` order."""
        states = ([values.copy() for values in step] for step in self._steps(symbols))
        gates, cells, hidden = map(np.array, zip(*states))
        outputs = self.readout @ hidden
        loss, d_scores, d_transitions = _crf_gradients(
            outputs[:, 0] + outputs[::-1, 1] + self.bias, self.transitions, tags
        )
        d_outputs = _stack_bidirectional(d_scores)
        d_gates = self._through_time(self.readout.mT @ d_outputs, gates, cells)

        hidden_size = hidden.shape[2]
        embedded = _stack_bidirectional(self.embedding[:, symbols].swapaxes(0, 1))
        ones = np.ones_like(hidden[:, :, :1])
        inputs = np.concatenate((_lag_one_step(hidden), embedded, ones), axis=2)
        d_embedded = np.moveaxis(self.gates[:, :, hidden_size:-1].mT @ d_gates, 2, 0)
        ids = _stack_bidirectional(symbols).ravel()
        vocab_size = self.embedding.shape[1]
        return loss, [
            np.array(
                [
                    np.bincount(ids, feature.ravel(), vocab_size)
                    for feature in d_embedded
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ hidden.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _steps(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the gates, cell states and hidden states at each step. The buffers are reused."""
        dim = self.readout.shape[2]
        batch = symbols.shape[1]
        dtype = self.gates.dtype
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.zeros((2, self.gates.shape[2], batch), dtype)
        inputs[:, -1] = 1
        gates = np.empty((2, 4 * dim, batch), dtype)
        cell = np.zeros((2, dim, batch), dtype)
        hidden = inputs[:, :dim]
        sigmoid_gates = gates[:, : 3 * dim]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        for t in range(len(symbols)):
            inputs[0, dim:-1], inputs[1, dim:-1] = embedded[:, t], embedded[:, ~t]
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            # (1 + tanh) / 2 is a sigmoid, which avoids evaluating a second activation function.
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += input_gate * candidate
            np.multiply(output_gate, np.tanh(cell), out=hidden)
            yield gates, cell, hidden

    def _through_time(self, d_hidden: np.ndarray, gates: np.ndarray, cells: np.ndarray):
        """Backpropagate hidden-state gradients through time to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        dh_dc = output_gate * (1 - tanh_cells**2)
        local_gradients = (
            candidate * 2 * input_gate * (1 - input_gate),
            _lag_one_step(cells) * 2 * forget_gate * (1 - forget_gate),
            tanh_cells * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        )
        d_gates = np.concatenate(local_gradients, axis=2)
        recurrent_weights = np.ascontiguousarray(self.gates[:, :, : cells.shape[2]].mT)
        d_recurrent = d_cell = 0
        for t in reversed(range(len(gates))):
            d_state = d_hidden[t] + d_recurrent
            d_cell = d_cell + d_state * dh_dc[t]
            d_gates[t] *= np.concatenate((d_cell, d_cell, d_state, d_cell), axis=1)
            d_recurrent = recurrent_weights @ d_gates[t]
            d_cell = d_cell * forget_gate[t]
        return d_gates


def decode_windows(
    emissions: np.ndarray,
    transitions: np.ndarray,
    margin: int,
    is_continuation: np.ndarray,
) -> np.ndarray:
    """Viterbi-decode overlapping windows and return the tags of their cores: time x windows.

    A core is a window without its margins. Where `is_continuation` is set, the core starts at the
    end of the previous window's core. All windows are decoded in one batch, using the leading
    margin as warm-up. Any window whose estimated initial scores differ from its predecessor's final
    scores is then decoded again, and backtracking is reconciled the same way. The result is the
    single best path through each chain of cores.
    """
    cores = emissions[margin : len(emissions) - margin]
    zero_scores = np.zeros_like(emissions[0])
    initial = _compute_viterbi_scores(emissions[:margin], transitions, zero_scores)[-1]
    scores = _compute_viterbi_scores(cores, transitions, initial)
    chained = np.flatnonzero(is_continuation)
    while len(
        stale := chained[
            _differ_beyond_constant(initial[:, chained], scores[-1][:, chained - 1])
        ]
    ):
        initial[:, stale] = scores[-1][:, stale - 1]
        scores[..., stale] = _compute_viterbi_scores(
            cores.take(stale, axis=2), transitions, initial[:, stale]
        )

    tags = _backtrack_paths(scores, transitions, scores[-1].argmax(axis=0))
    while True:
        end_tags = (
            scores[-1][:, chained - 1] + transitions[:, tags[0, chained]]
        ).argmax(axis=0)
        mismatched = end_tags != tags[-1, chained - 1]
        if not mismatched.any():
            return tags
        stale = chained[mismatched] - 1
        tags[:, stale] = _backtrack_paths(
            scores[..., stale], transitions, end_tags[mismatched]
        )


def _compute_viterbi_scores(
    emissions: np.ndarray, transitions: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return the best path score per time step and tag, given the scores before the first step."""
    scores = np.empty_like(emissions)
    previous = np.ascontiguousarray(initial - initial.max(axis=0))
    # Repeat the transitions per window: adding full arrays is much faster than broadcasting.
    tiled_transitions = np.repeat(transitions.T[:, :, None], initial.shape[1], axis=2)
    candidates = np.empty_like(tiled_transitions)
    for t, emission in enumerate(emissions):
        best_incoming = np.add(tiled_transitions, previous, out=candidates).max(axis=1)
        previous = np.add(best_incoming, emission, out=scores[t])
    return scores


def _backtrack_paths(
    scores: np.ndarray, transitions: np.ndarray, last_tags: np.ndarray
) -> np.ndarray:
    """Backtrack the best paths. A vectorized check skips paths that never leave tag 0."""
    tags = np.zeros((len(scores), len(last_tags)), np.uint8)
    tags[-1] = last_tags
    max_diffs = np.array(
        [(score - scores[:, 0]).max(axis=0) for score in scores.swapaxes(0, 1)]
    )
    active = np.flatnonzero(
        (last_tags > 0) | ((max_diffs + transitions[:, :1]).argmax(axis=0) > 0)
    )
    scores, last_tags = scores.take(active, axis=2), last_tags[active]
    for t in reversed(range(len(scores) - 1)):
        last_tags = (scores[t] + transitions.take(last_tags, axis=1)).argmax(axis=0)
        tags[t, active] = last_tags
    return tags


def _differ_beyond_constant(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return, per column, whether the scores differ by more than a constant offset."""
    return np.ptp(first - second, axis=0) > _CONVERGENCE_TOLERANCE


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return the CRF loss and its score and transition gradients, using forward-backward."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    likelihoods = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = np.empty_like(shifted)
    beta = np.ones_like(shifted)
    scales = np.empty_like(shifted[:, :1])
    prior = 1.0
    for t, likelihood in enumerate(likelihoods):
        joint = prior * likelihood
        scales[t] = joint.sum(axis=0)
        alpha[t] = joint / scales[t]
        prior = exp_transitions.T @ alpha[t]
    likelihoods /= scales
    for t in range(len(scores) - 1, 0, -1):
        beta[t - 1] = exp_transitions @ (likelihoods[t] * beta[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_counts = exp_transitions * (alpha[:-1] @ (likelihoods * beta)[1:].mT).sum(
        axis=0
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot).sum()
        - transitions[tags[:-1], tags[1:]].sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, one for each LSTM direction."""
    return np.stack((values, values[::-1]), axis=1)


def _lag_one_step(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros_like(values[:1]), values[:-1]))
