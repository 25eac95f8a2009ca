"""Likelihood of words under a unigram model of pieces, summed over all segmentations."""

from __future__ import annotations

import numpy as np

END = b" "  # closes every word, so that the likelihoods of all words sum to one
LONGEST = 64  # bytes of a word that are read at once; no piece spans two such parts


class Lattice:
    """Piece probabilities with forward and backward sums over the segmentations of words.

    Pieces form a trie. Words of one length are read together, a column of
    bytes at a time; from each position the pieces that start there are followed
    for all words at once. Single bytes are always pieces, so every word has a
    segmentation. Weights have a column per class of texts, and so have results.
    """

    def __init__(self, pieces: dict[bytes, np.ndarray]):
        total = sum(pieces.values())
        weights = {bytes([b]): 1e-4 * total / 256 for b in range(256)}
        for piece, weight in pieces.items():
            if piece:
                weights[piece] = weights.get(piece, 1e-9 * total) + weight
        self.pieces = sorted(weights)
        self.log = np.log(np.array([weights[p] for p in self.pieces]) / sum(weights.values()))
        nodes, edges = {b"": 0}, []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    edges.append((nodes[piece[:end - 1]] * 256 + piece[end - 1], len(nodes)))
                    nodes[piece[:end]] = len(nodes)
        edges.sort()
        self.edges, self.targets = np.array(edges, np.int64).T
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))

    def arcs(self, words: np.ndarray):
        """(start, end, rows, pieces): the pieces from start to end, and the rows of ``words`` that have them."""
        for start in range(words.shape[1]):
            rows, node = np.arange(len(words)), np.zeros(len(words), np.int64)
            for end in range(start + 1, words.shape[1] + 1):
                key = node * 256 + words[rows, end - 1]
                at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                found = self.edges[at] == key
                rows, node = rows[found], self.targets[at[found]]
                if not len(rows):
                    break
                whole = self.piece[node] >= 0
                if whole.any():
                    yield start, end, rows[whole], self.piece[node[whole]]

    def forward(self, words: np.ndarray, arcs=None) -> np.ndarray:
        """The log-likelihood of every prefix, by end, word and class."""
        sums = np.full((words.shape[1] + 1, len(words), self.log.shape[1]), -np.inf)
        sums[0] = 0
        for start, end, rows, pieces in arcs or self.arcs(words):
            sums[end, rows] = np.logaddexp(sums[end, rows], sums[start, rows] + self.log[pieces])
        return sums

    def expected(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the weighted words, over all of their segmentations."""
        arcs = list(self.arcs(words))
        before = self.forward(words, arcs)
        after = np.full_like(before, -np.inf)
        after[-1] = 0
        counts = np.zeros_like(self.log)
        for start, end, rows, pieces in sorted(arcs, key=lambda a: -a[0]):
            through = self.log[pieces] + after[end, rows]
            after[start, rows] = np.logaddexp(after[start, rows], through)
            share = np.exp(before[start, rows] + through - before[-1, rows]) * weights[rows]
            for kind in range(share.shape[1]):
                counts[:, kind] += np.bincount(pieces, share[:, kind], len(counts))
        return counts


def by_length(words: list[bytes], cells: int = 2_000_000):
    """(indices, byte matrix) of words of equal length, each closed by ``END``; at most ``cells`` bytes.

    A word longer than ``LONGEST``, such as encoded data or text without blanks, comes in parts, whose
    log-likelihoods add up. It has no segmentation across them, so the work grows with its length only.
    """
    parts, owner = [w + END for w in words], np.arange(len(words))
    if max(map(len, parts), default=0) > LONGEST:
        owner = np.repeat(owner, [-(-len(part) // LONGEST) for part in parts])
        parts = [part[at:at + LONGEST] for part in parts for at in range(0, len(part), LONGEST)]
    sizes = np.array([len(part) for part in parts])
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]]) if len(group) else 1
        step = max(cells // size // 16, 1)
        for at in range(0, len(group), step):
            some = group[at:at + step]
            yield owner[some], np.frombuffer(b"".join(parts[i] for i in some), np.uint8).reshape(-1, size)
