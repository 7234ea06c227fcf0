"""Route binned rows to decision tree nodes."""

from collections.abc import Iterator

import numpy as np

# Below this fraction of non-zero bitmap bytes, using row indices is faster than a full scan.
_SPARSE_DENSITY_THRESHOLD = 0.04

# Path from the root to a node. Each step is (feature, last bin of the left branch, go left).
Path = tuple[tuple[int, int, bool], ...]
# A node index, or a split: (feature, last bin of the left branch, left route, right route).
Route = int | tuple[int, int, "Route", "Route"]
# A route and the node values it indexes. Rows that match no listed node map to index 0.
Lookup = tuple[Route, np.ndarray]


def build_lookup(node_values: dict[Path, float], elsewhere: float = 0) -> Lookup:
    """Build a lookup from node paths to values. No node may be a descendant of another."""
    node_indices = {path: index for index, path in enumerate(node_values, start=1)}
    return _build_route(node_indices), np.array([elsewhere, *node_values.values()])


def apply_lookup(lookup: Lookup, bins: np.ndarray) -> np.ndarray:
    """Return each row's node value, or a scalar if the route has no splits."""
    route, values = lookup
    return values.take(
        _evaluate_route(route, bins, np.min_scalar_type(len(values)).type)
    )


def group_rows_by_node(
    route: Route, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (node index, row indices) for each non-empty node, excluding index 0."""
    return _route_by_bitmap(route, bins, np.packbits(np.ones(bins.shape[1], bool)))


def _route_by_bitmap(
    route: Route, bins: np.ndarray, bitmap: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if not route:
        return
    if isinstance(route, int) or np.count_nonzero(
        bitmap
    ) < _SPARSE_DENSITY_THRESHOLD * len(bitmap):
        yield from _route_by_indices(route, bins, _bitmap_to_indices(bitmap))
    else:
        feature, split_bin, left, right = route
        right_mask = bitmap & np.packbits(bins[feature] > split_bin)
        yield from _route_by_bitmap(left, bins, bitmap ^ right_mask)
        yield from _route_by_bitmap(right, bins, right_mask)


def _route_by_indices(
    route: Route, bins: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if not route or not len(row_indices):
        return
    if isinstance(route, int):
        yield route, row_indices
    else:
        feature, split_bin, left, right = route
        right_mask = bins[feature].take(row_indices) > split_bin
        yield from _route_by_indices(left, bins, row_indices.compress(~right_mask))
        yield from _route_by_indices(right, bins, row_indices.compress(right_mask))


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits, unpacking only non-zero bytes."""
    (byte_indices,) = (bitmap != 0).nonzero()
    (bit_indices,) = np.unpackbits(bitmap.take(byte_indices)).view(bool).nonzero()
    skipped_bits = 8 * (byte_indices - np.arange(len(byte_indices)))
    return bit_indices + skipped_bits.take(bit_indices >> 3)


def _build_route(node_indices: dict[Path, int]) -> Route:
    """Build the nested splits leading to each node index. Branches without a node map to 0."""
    if not node_indices or () in node_indices:
        return node_indices.get((), 0)
    branches = {True: {}, False: {}}
    for path, index in node_indices.items():
        feature, split_bin, is_left = path[0]
        branches[is_left][path[1:]] = index
    return (
        feature,
        split_bin,
        _build_route(branches[True]),
        _build_route(branches[False]),
    )


def _evaluate_route(route: Route, bins: np.ndarray, index_type: type) -> np.ndarray:
    """Return each row's node index. Bitwise branch selection is much faster than `np.where`."""
    if isinstance(route, int):
        return index_type(route)
    feature, split_bin, left, right = route
    left = _evaluate_route(left, bins, index_type)
    right = _evaluate_route(right, bins, index_type)
    return left ^ ((bins[feature] > split_bin).view(np.uint8) * (left ^ right))
