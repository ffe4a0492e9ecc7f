"""Sample lattice paths without replacement using the Gumbel top-k trick and A* search.

Adding independent Gumbel noise to each path's log-probability and taking the top k gives a sample without
replacement (Kool et al., 2019). The maximum perturbed score in a set of paths is itself Gumbel-distributed, with the
set's log-probability as its location, and can be sampled before the argmax is known (Maddison et al., 2014).
That score is an exact A* heuristic. The priority queue holds disjoint sets of paths, each with a common prefix:

- A *branch* contains all paths that diverge from a sampled path at a given edge. Its argmax is an ordinary random
  completion of the prefix.
- A *remainder* contains all paths that share a given prefix with a sampled path, excluding that path. It is split
  at its next node.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

import numpy as np

from roadpulse.llm.lattice import Lattice


class Sample(NamedTuple):
    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _Path(NamedTuple):
    """A path with suffix log-probabilities: ``tails[i]`` covers ``edges[i:]``, and ``tails[-1]`` is 0."""

    edges: np.ndarray
    tails: np.ndarray


class GumbelSearch:
    """Gumbel top-k search over one text in a lattice. Each ``Lattice.draw`` result completes one sample."""

    def __init__(self, lattice: Lattice, text_index: int, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._first_span, self._end_span = lattice.first_spans[
            text_index : text_index + 2
        ].tolist()
        self._agenda = []
        self._serials = itertools.count()

    def run(self, draws: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[Sample]:
        """Return ``len(draws)`` distinct paths in sampling order, or all paths if there are fewer."""
        paths = []
        self._push(self._gumbel(0.0), None, 0, None)
        while self._agenda and len(paths) < len(draws):
            neg_score, _, path, depth, edge = heapq.heappop(self._agenda)
            if path is not None and edge is None:
                self._divide(-neg_score, path, depth)
                continue
            prefix = (
                np.empty(0, np.int32)
                if path is None
                else self._to_end_of_span(path.edges[:depth], edge)
            )
            depth = 0 if path is None else depth + 1
            paths.append(path := self._completed(prefix, *draws[len(paths)]))
            if path.tails[depth] < 0:
                self._push(
                    self._gumbel_below(_log_remaining_mass(path, depth), -neg_score),
                    path,
                    depth,
                    None,
                )
        # A path is included if its perturbed score exceeds the highest score among the unsampled paths.
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(edges, tails.item(0), _log_inclusion(tails.item(0) - threshold))
            for edges, tails in paths
        ]

    def _divide(self, score: float, path: _Path, depth: int) -> None:
        """Split a remainder into subsets at the next branching node. One subset inherits its ``score``."""
        lattice = self._lattice
        depth = int(path.tails.searchsorted(path.tails[depth], "right")) - 1
        path_edge = path.edges.item(depth)
        prefix_log_prob = path.tails.item(0) - path.tails.item(depth)
        node = lattice.sources.item(path_edge)
        other_edges = (
            edge
            for edge in range(*lattice.first_edges[node : node + 2].tolist())
            if edge != path_edge
        )
        subsets = [
            (prefix_log_prob + lattice.log_chances.item(edge), depth, edge)
            for edge in other_edges
        ]
        if path.tails[depth + 1] < 0:
            subsets.append((_log_remaining_mass(path, depth + 1), depth + 1, None))
        best_subset = max(subsets, key=lambda subset: self._gumbel(subset[0]))
        for subset in subsets:
            self._push(
                (
                    score
                    if subset is best_subset
                    else self._gumbel_below(subset[0], score)
                ),
                path,
                *subset[1:],
            )

    def _to_end_of_span(self, prefix: np.ndarray, edge: int) -> np.ndarray:
        edges = [edge]
        while (node := self._lattice.targets.item(edges[-1])) != self._lattice.end:
            edges.append(self._lattice.step(node, self._random.random()))
        return np.concatenate([prefix, edges])

    def _completed(
        self, prefix: np.ndarray, sampled: np.ndarray, offsets: np.ndarray
    ) -> _Path:
        next_span = self._first_span + np.count_nonzero(
            self._lattice.targets.take(prefix) == self._lattice.end
        )
        edges = np.concatenate(
            [prefix, sampled[offsets[next_span] : offsets[self._end_span]]],
            dtype=np.int64,
        )
        suffix_log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_chances.take(edges)[::-1].cumsum(
            out=suffix_log_probs[:-1][::-1]
        )
        return _Path(edges, suffix_log_probs)

    def _push(
        self, score: float, path: _Path | None, depth: int, edge: int | None
    ) -> None:
        heapq.heappush(self._agenda, (-score, next(self._serials), path, depth, edge))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate(1.0) or math.ulp(0))

    def _gumbel_below(self, location: float, upper_bound: float) -> float:
        score = self._gumbel(location)
        return min(score, upper_bound) - math.log1p(math.exp(-abs(score - upper_bound)))


def _log_remaining_mass(path: _Path, depth: int) -> float:
    suffix_log_prob = path.tails.item(depth)
    return path.tails.item(0) - suffix_log_prob + math.log(-math.expm1(suffix_log_prob))


def _log_inclusion(margin: float) -> float:
    """Compute ``log(1 - exp(-exp(margin)))``, avoiding underflow when a long text makes ``margin`` very negative."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
