"""Context-tree weighting (CTW) computations, applied to one part of the tree at a time.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). A byte is encoded as
eight binary decisions, each with its own context tree over the preceding bytes. Every node holds a
Krichevsky-Trofimov (KT) estimate for its decision, mixed with its children at equal weight.

An n-gram packs a byte and its context into one integer: the byte takes the lowest 8 bits and the
context the higher bits, with the most recent byte most significant. Node ids use the same layout,
except that the low byte identifies the decision: a leading 1 followed by the bits decided so far.
"""

import math
from dataclasses import dataclass

import numpy as np

BIT_POSITIONS = range(8)


@dataclass(frozen=True)
class TreeLevel:
    """A sorted subset of the `nodes` at one depth, with each node's counts of zeros and ones.

    `log_weighted` is the log weighted probability of all decisions observed at a node. `own_share`
    is the fraction of that probability from the node's own estimate rather than longer contexts.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability at its node, mixed with `child_prob` if given."""
        indices = np.searchsorted(self.nodes, nodes)
        estimate = (self.counts[bits, indices] + 0.5) / (
            self.counts[:, indices].sum(axis=0) + 1
        )
        return (
            estimate
            if child_prob is None
            else child_prob + self.own_share[indices] * (estimate - child_prob)
        )


def get_bit_decisions(
    ngrams: np.ndarray, bit_position: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf node and bit value for the decision at `bit_position`."""
    byte = ngrams & 0xFF
    return (
        ngrams - byte | (0x100 | byte) >> (8 - bit_position),
        byte >> (7 - bit_position) & 1,
    )


def get_ancestors(nodes: np.ndarray, levels_up: int = 1) -> np.ndarray:
    """Return each node's ancestor by dropping the oldest `levels_up` bytes of its context."""
    return nodes >> 8 * (levels_up + 1) << 8 | nodes & 0xFF


def build_weighted_levels(
    nodes: np.ndarray,
    counts: np.ndarray,
    log_children: np.ndarray | None,
    num_levels: int,
) -> list[TreeLevel]:
    """Build `num_levels` tree levels upwards from the given nodes, returned deepest first.

    `nodes` may contain duplicates: one entry per child or, at the leaves, one per n-gram.
    """
    levels = []
    for _ in range(num_levels):
        nodes, inverse = np.unique(nodes, return_inverse=True)
        counts = np.array(
            [np.bincount(inverse, bit_counts, len(nodes)) for bit_counts in counts]
        )
        log_estimate = log_kt(*counts)
        log_split = (
            log_estimate
            if log_children is None
            else np.bincount(inverse, log_children, len(nodes))
        )
        log_sum = np.logaddexp(log_estimate, log_split)
        levels.append(
            TreeLevel(
                nodes, counts, log_sum - math.log(2), np.exp(log_estimate - log_sum)
            )
        )
        nodes, log_children = get_ancestors(nodes), levels[-1].log_weighted
    return levels


def build_levels_from_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, bit_position: int, num_levels: int
) -> list[TreeLevel]:
    """Build the deepest levels for `bit_position` from the counts of all n-grams under them."""
    nodes, bits = get_bit_decisions(ngrams, bit_position)
    return build_weighted_levels(
        nodes, np.array([counts * (1 - bits), counts * bits]), None, num_levels
    )


def predict(
    ngrams: np.ndarray, bit_position: int, levels: list[TreeLevel]
) -> np.ndarray:
    """Return the probability of each n-gram's bit at `bit_position`, mixed from leaves to root."""
    nodes, bits = get_bit_decisions(ngrams, bit_position)
    probability = None
    for levels_up, level in enumerate(levels):
        probability = level.mix(get_ancestors(nodes, levels_up), bits, probability)
    return probability


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
