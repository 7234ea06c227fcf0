"""Task-local Jaccard join that searches a prefix tree of ordered sets with a batch of probes."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

LINKS_SCHEMA = "node long, root long, links long"


class _ProbeMatrix:
    """A bit matrix of probe sets, for computing token overlap with many sets at once."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, token_count: int
    ) -> None:
        self.sizes = sizes
        self.lengths = np.array([len(tokens) for tokens in sets], np.int64)
        self._bits = np.zeros((token_count, len(sets) // 8 + 1), np.uint8)
        for index, tokens in enumerate(sets):
            self._bits[tokens, index // 8] |= 128 >> index % 8

    def overlaps(self, tokens: np.ndarray, active: np.ndarray) -> np.ndarray:
        first_byte = active[0] // 8
        last_byte = active[-1] // 8
        membership = np.unpackbits(
            self._bits[tokens, first_byte : last_byte + 1], axis=1
        )
        return membership.sum(axis=0, dtype=np.int32)[active - 8 * first_byte]


class _PrefixTree:
    """A path-compressed trie stored as sorted paths, so each subtree is a contiguous range."""

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._order = sorted(
            range(len(paths)), key=lambda index: paths[index].tobytes()
        )
        self._paths = [paths[index] for index in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

    def matches(
        self, probes: _ProbeMatrix, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each stored set that meets the threshold, with its matching probes.

        An edge's overlap is computed once for all sets below it. A probe is pruned from a subtree
        as soon as it would miss the threshold even by matching the rest of the longest path. No
        tokens remain at a leaf, so there this upper bound equals the exact similarity.
        """
        all_probes = np.arange(len(probes.sizes))
        stack = [(0, len(self._paths), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            if not len(active):
                continue
            path = self._paths[low]
            branch_depths = self._forks[low : high - 1]
            edge_end = branch_depths.min(initial=len(path))
            # Traverse long edges in chunks so that probes that cannot match are pruned early.
            next_depth = min(edge_end, depth + len(path) // 4 + 32)
            overlap = overlap + probes.overlaps(path[depth:next_depth], active)

            remaining = self._lengths[low:high].max() - next_depth
            max_overlap = np.minimum(overlap + remaining, probes.lengths[active])
            min_unmatched = np.maximum(
                self._sizes[low:high].min() - max_overlap, next_depth - overlap
            )
            min_union = probes.sizes[active] + min_unmatched
            can_match = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            active, overlap = active[can_match], overlap[can_match]

            if next_depth < edge_end:
                stack.append((low, high, next_depth, active, overlap))
            elif len(branch_depths):
                bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(branch_depths == edge_end)),
                    high,
                ]
                stack.extend(
                    (*child, next_depth, active, overlap) for child in pairwise(bounds)
                )
            elif len(active):
                yield self._order[low], active


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.flatnonzero(left[:length] != right[:length]).min(initial=length)


def similarity_join_block(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the `stored` sets with the `probe` sets without materializing the matching pairs.

    Each set has a `node` id, a `size`, a number of `copies` and ordered `tokens`, which may omit
    tokens unique to that set. Returns one row per matched set, with the smallest node in its
    connected component and its number of matching documents, both local to this block.
    """
    nodes, sizes, copies, is_stored, is_probe = (
        sets[name].to_numpy() for name in ("node", "size", "copies", "stored", "probe")
    )
    token_lists = sets["tokens"].combine_chunks()
    encoded = token_lists.flatten().dictionary_encode()
    tokens = np.split(
        encoded.indices.to_numpy(),
        np.cumsum(token_lists.value_lengths().to_numpy())[:-1],
    )
    stored_rows, probe_rows = np.flatnonzero(is_stored), np.flatnonzero(is_probe)
    # Similar probes tend to be active together; sorting packs them into the same matrix bytes.
    probe_rows = np.array(
        sorted(probe_rows, key=lambda index: tokens[index].tobytes()), np.int64
    )
    tree = _PrefixTree([tokens[index] for index in stored_rows], sizes[stored_rows])
    probes = _ProbeMatrix(
        [tokens[index] for index in probe_rows],
        sizes[probe_rows],
        len(encoded.dictionary),
    )

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for leaf, matched_probes in tree.matches(probes, threshold):
        stored_row = stored_rows[leaf]
        matched_rows = probe_rows[matched_probes][
            probe_rows[matched_probes] != stored_row
        ]
        link_counts[stored_row] += copies[matched_rows].sum()
        # Skip matches that are also stored: they count this link when their own leaf is visited.
        link_counts[matched_rows[~is_stored[matched_rows]]] += copies[stored_row]
        linked_roots = np.append(roots[matched_rows], roots[stored_row])
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
