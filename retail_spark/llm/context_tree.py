"""Context-tree weighting over byte n-gram counts.

A gram is ``depth`` context bytes and the byte after them, packed into one
integer with the most recent context byte highest and the next byte lowest.
The next byte is predicted as eight binary decisions; every pair of context
and bit prefix is a node with its own Krichevsky-Trofimov (KT) estimate.  A
node mixes its own estimate with those of its longer contexts, half and half
before any data is seen, so a context of any length is used as far as the
counts support it.  KT block probabilities depend on counts alone, so the
whole tree follows from counts that were summed in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 8
LOG_HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, by Stirling's series."""
    x = np.asarray(x, dtype=np.float64)
    product = x.copy()
    for step in range(1, 7):
        product *= x + step
    y = x + 7.0
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a block with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class Nodes:
    """Tree nodes of one depth and one bit position, sorted by key."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def deepest_nodes(grams: np.ndarray, counts: np.ndarray, bit: int) -> tuple[Nodes, np.ndarray]:
    """Nodes of the longest contexts, and the node of each (sorted) gram."""
    key = grams >> np.uint64(BITS - bit)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    node_of = np.cumsum(np.r_[True, key[1:] != key[:-1]]) - 1 if len(key) else np.empty(0, np.int64)
    is_one = (grams >> np.uint64(BITS - 1 - bit)) & np.uint64(1)
    total = np.add.reduceat(counts, first) if len(first) else counts[:0]
    ones = np.add.reduceat(counts * is_one.astype(counts.dtype), first) if len(first) else counts[:0]
    return Nodes(key[first], total - ones, ones, log_kt(total - ones, ones)), node_of


def shorter(nodes: Nodes, bit: int) -> tuple[Nodes, np.ndarray]:
    """Nodes whose context is one byte shorter, and the parent of each given node."""
    low = np.uint64((1 << bit) - 1)
    parent_key = ((nodes.key >> np.uint64(bit + BITS)) << np.uint64(bit)) | (nodes.key & low)
    key, parent = np.unique(parent_key, return_inverse=True)
    zeros = np.bincount(parent, nodes.zeros, len(key))
    ones = np.bincount(parent, nodes.ones, len(key))
    longer = np.bincount(parent, nodes.log_weighted, len(key))
    return Nodes(key, zeros, ones, LOG_HALF + np.logaddexp(log_kt(zeros, ones), longer)), parent


def climb(nodes: Nodes, bit: int, levels: int) -> tuple[Nodes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mix predictions over the next ``levels`` shorter contexts.

    The chance of a one at a given node, ``p``, becomes ``base + gain * p`` at
    its ancestor.  A node without training data is not part of the tree: there
    the prediction is ``unseen``, that of its longest context with data.
    Returns the ancestors, each node's ancestor, ``base``, ``gain`` and ``unseen``.
    """
    ancestor = np.arange(len(nodes.key))
    base, gain = np.zeros(len(ancestor)), np.ones(len(ancestor))
    unseen, known = np.full(len(ancestor), 0.5), np.zeros(len(ancestor), bool)
    for _ in range(levels):
        nodes, parent = shorter(nodes, bit)
        ancestor = parent[ancestor]
        total = nodes.zeros + nodes.ones
        own = ((nodes.ones + 0.5) / (total + 1.0))[ancestor]
        stay = np.exp(LOG_HALF + log_kt(nodes.zeros, nodes.ones) - nodes.log_weighted)[ancestor]
        base, gain = stay * own + (1 - stay) * base, (1 - stay) * gain
        unseen = np.where(known, stay * own + (1 - stay) * unseen, own)
        known |= total[ancestor] > 0
    return nodes, ancestor, base, gain, unseen


def mixed(nodes: Nodes, base: np.ndarray, gain: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Chance of a one after mixing, for nodes whose own estimate starts the climb."""
    total = nodes.zeros + nodes.ones
    return np.where(total > 0, base + gain * (nodes.ones + 0.5) / (total + 1.0), unseen)


def log10_probabilities(grams: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """Log10 probability of each gram's last byte after its context (grams sorted, distinct)."""
    result = np.zeros(len(grams))
    for bit in range(BITS):
        nodes, node_of = deepest_nodes(grams, counts, bit)
        _, _, base, gain, unseen = climb(nodes, bit, depth)
        one = mixed(nodes, base, gain, unseen)[node_of]
        is_one = ((grams >> np.uint64(BITS - 1 - bit)) & np.uint64(1)).astype(bool)
        result += np.log10(np.where(is_one, one, 1 - one))
    return result
