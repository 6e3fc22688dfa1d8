"""Sample segmentations from a subword lattice using forward filtering and backward sampling.

Nodes are byte offsets and edges are matching pieces. The forward pass sums the weights of all paths
into each node. The backward pass starts at the end and samples each edge in proportion to its share
of that sum, which samples a full path in proportion to its weight.

The lattice splits into independent *segments* at offsets that no piece spans. Segments are short,
so each step is vectorized across all segments of many texts. Runs that are too long to batch, such
as padding or a gene sequence, use `StreamingLattice`, which gives the same result.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pubsync.llm.arrays import GOLDEN_GAMMA, hash_uint64


class Edges(NamedTuple):
    """Start offsets and piece IDs of all matches of a given ``length``."""

    length: int
    starts: np.ndarray
    pieces: np.ndarray


def _uniform_draws(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a deterministic value in [0, 1) per text position, used to sample its incoming edge."""
    return (
        hash_uint64(seeds + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11
    ) * 2.0**-53


class Lattice:
    """A forward-filtered lattice over ``size`` bytes. Node 0 represents every segment's start."""

    def __init__(self, size: int, edges: Sequence[Edges], log_weights: np.ndarray):
        edges = sorted(edges, key=lambda group: group.length)
        max_end = np.zeros(size, np.int64)
        in_degree = np.zeros(size + 1, np.int64)
        for length, starts, _ in edges:
            max_end[starts] = starts + length
            in_degree[starts + length] += 1
        nodes = np.arange(size + 1)
        is_boundary = np.append(True, np.maximum.accumulate(max_end) == nodes[1:])
        self.segment_ends = np.flatnonzero(is_boundary)[1:]

        # Order edges by their end node's depth in its segment, then by end node, longest first.
        depth = np.append(
            0, nodes[1:] - np.maximum.accumulate(nodes * is_boundary)[:-1]
        )
        end_nodes = np.flatnonzero(in_degree)
        sort_keys = depth[end_nodes].astype(np.min_scalar_type(depth.max()))
        end_nodes = end_nodes[np.argsort(sort_keys, kind="stable")]
        offsets = np.append(0, np.cumsum(in_degree[end_nodes]))
        self._first_edge = np.zeros(size + 1, np.int64)
        self._first_edge[end_nodes] = offsets[:-1]
        self._origin = np.empty(offsets[-1], np.int64)
        self._piece = np.empty(offsets[-1], np.int32)
        next_free = self._first_edge.copy()
        for length, starts, pieces in reversed(edges):
            edge_ids = next_free[starts + length]
            self._origin[edge_ids], self._piece[edge_ids] = (
                starts * ~is_boundary[starts],
                pieces,
            )
            next_free[starts + length] = edge_ids + 1

        edge_scores = log_weights[self._piece]
        log_alpha = np.zeros(size + 1)
        depth_bounds = np.flatnonzero(np.diff(depth[end_nodes], prepend=-1, append=-1))
        for start, stop in itertools.pairwise(depth_bounds.tolist()):
            batch = slice(offsets[start], offsets[stop])
            edge_scores[batch] += log_alpha[self._origin[batch]]
            group_starts = offsets[start:stop] - batch.start
            log_alpha[end_nodes[start:stop]] = np.logaddexp.reduceat(
                edge_scores[batch], group_starts
            )
        self._chance = np.exp(
            edge_scores - np.repeat(log_alpha[end_nodes], in_degree[end_nodes])
        )
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance[offsets[1:] - 1] = np.inf

    def sample(
        self, ends: np.ndarray, shifts: np.ndarray, seeds: np.ndarray, size: int
    ):
        """Sample a path for each occurrence of a segment in a text of ``size`` bytes.

        Each occurrence ends at node ``ends`` and is offset by ``shifts`` bytes in the text. The
        choice at a text position depends only on that position and the occurrence's seed. Returns
        an array with each sampled piece ID at the piece's last byte, and -1 elsewhere.
        """
        sampled, nodes = np.full(size, -1, np.int32), ends
        while len(nodes):
            positions = nodes + shifts
            residual = _uniform_draws(seeds, positions)
            edges = self._first_edge[nodes]
            residual -= self._chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            sampled[positions - 1], nodes = self._piece[edges], self._origin[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            shifts = shifts[active]
            seeds = seeds[active]
        return sampled


class StreamingLattice:
    """Forward-filters a run of any length in chunks, with pieces of up to ``max_piece_len`` bytes.

    Only the forward scores of the last ``max_piece_len`` nodes carry over between chunks. The edge
    that the backward pass takes from a node is independent of the path to that node, so an edge is
    sampled for every node while the chunk is in memory, and the rest of the chunk is discarded.
    """

    def __init__(self, max_piece_len: int, log_weights: np.ndarray, seed: np.uint64):
        self._log_weights = np.append(log_weights, -np.inf)
        self._seed = seed
        self._last_sums = np.append(np.full(max_piece_len - 1, -np.inf), 0.0)
        self._passed = 0

    def choose(self, candidates: np.ndarray) -> np.ndarray:
        """Sample a piece for each node in the next chunk, or -1 if no piece ends there.

        ``candidates`` has one row per node and one column per piece length, descending to 1. Each
        entry is the ID of the piece of that length ending at the node, or -1 if there is none.
        """
        (size, max_len), overlap = candidates.shape, len(self._last_sums)
        nodes = np.flatnonzero((candidates >= 0).any(axis=1))
        pieces = candidates[nodes]
        log_alpha = np.append(self._last_sums, np.full(size, -np.inf))
        origin_scores = sliding_window_view(log_alpha[overlap - max_len :], max_len)
        edge_scores = self._log_weights[pieces]
        logsumexp = np.logaddexp.reduce
        for node, scores in zip(nodes.tolist(), edge_scores, strict=True):
            scores += origin_scores[node]
            log_alpha[overlap + node] = logsumexp(scores)

        cdf = np.exp(edge_scores - log_alpha[overlap + nodes, None]).cumsum(axis=1)
        sampled_edges = (
            cdf <= _uniform_draws(self._seed, self._passed + nodes + 1)[:, None]
        ).sum(axis=1)
        last_edges = max_len - 1 - (pieces[:, ::-1] >= 0).argmax(axis=1)
        sampled = np.full(size, -1, np.int32)
        sampled[nodes] = candidates[nodes, np.minimum(sampled_edges, last_edges)]
        self._last_sums, self._passed = (
            log_alpha[-overlap:] - log_alpha[-overlap:].max(),
            self._passed + size,
        )
        return sampled


def backtrack(sampled: np.ndarray, piece_lengths: np.ndarray) -> np.ndarray:
    """Keep the sampled pieces on the path back from the last node, and set the rest to -1."""
    steps = memoryview(piece_lengths[sampled])
    on_path = bytearray(len(sampled))
    node = len(sampled)
    while node:
        on_path[node - 1] = True
        node -= steps[node - 1]
    return np.where(np.frombuffer(on_path, bool), sampled, -1)
