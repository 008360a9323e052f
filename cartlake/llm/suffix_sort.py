"""Deep-shallow sorting of the suffixes in one task's buckets (Manzini and Ferragina, 2004)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cartlake.llm.batches import sizes_to_offsets, run_start_mask

SHALLOW_BYTES = 64


def deep_shallow_sort(
    suffixes: Sequence[bytes], shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's longest common prefix (LCP) length with its predecessor.

    Multikey quicksort sorts on the first `shallow_bytes`, which must be a multiple of eight. Tied suffixes share a
    long prefix that quicksort would compare repeatedly, so each tied group is sorted with a blind trie instead.
    """
    prefixes = (
        np.array(suffixes, f"S{shallow_bytes}")
        .view(np.uint8)
        .reshape(-1, shallow_bytes)
    )
    order = _multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
    lengths = np.fromiter(map(len, suffixes), np.int64)[order]
    mismatches = prefixes[order[1:]] != prefixes[order[:-1]]
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )

    boundaries = np.flatnonzero(
        np.concatenate([[True], mismatches.any(axis=1), [True]])
    )
    for group in np.flatnonzero(np.diff(boundaries) > 1):
        start, end = boundaries[group : group + 2]
        order[start:end], group_lcp = zip(
            *_blind_sort(suffixes, order[start:end].tolist())
        )
        lcp[start + 1 : end] = group_lcp[1:]
        for boundary in (start, end):
            if 0 < boundary < len(order):
                lcp[boundary] = _common_prefix_length(
                    suffixes[order[boundary - 1]], suffixes[order[boundary]]
                )
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys`.

    Each pass applies a three-way partition to all unsorted segments at once, with one pivot per segment.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    positions = order.copy()
    segment = np.zeros_like(order)
    depth = np.zeros_like(order)
    while len(positions):
        is_start = run_start_mask(segment)
        starts = np.flatnonzero(is_start)
        segment = np.cumsum(is_start) - 1
        symbols = keys[order[positions], depth]
        pivots = symbols[rng.integers(starts, np.append(starts[1:], len(positions)))][
            segment
        ]
        side = (symbols >= pivots).astype(np.int64) + (symbols > pivots)

        partition = 3 * segment + side
        sizes = np.bincount(partition)
        perm = np.empty_like(positions)
        partition_starts = sizes_to_offsets(sizes)
        for indices in (np.flatnonzero(side == side_id) for side_id in range(3)):
            segment_offsets = np.searchsorted(indices, starts)[segment[indices]]
            perm[
                partition_starts[partition[indices]]
                + np.arange(len(indices))
                - segment_offsets
            ] = indices

        # Only the partition equal to its pivot advances to the next symbol.
        order[positions], partition, depth = (
            order[positions[perm]],
            partition[perm],
            (depth + (side == 1))[perm],
        )
        is_unsorted = (sizes[partition] > 1) & (depth < keys.shape[1])
        positions = positions[is_unsorted]
        segment = partition[is_unsorted]
        depth = depth[is_unsorted]
    return order


def _blind_sort(
    suffixes: Sequence[bytes], indices: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (index, LCP with the previous suffix) for the suffixes at `indices`, in sorted order.

    An internal node is (depth, children keyed by the byte at that depth); a leaf lists the indices of identical
    suffixes. Skipped bytes are not stored, so an insertion descends to a leaf without checking them and then does
    a single full comparison against that leaf's suffix.
    """
    root = {b"": [indices[0]]}
    for index in indices[1:]:
        suffix, node = suffixes[index], root[b""]
        while type(node) is tuple:
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if leaf_suffix == suffix:
            node.append(index)
            continue
        lcp, parent, edge = _common_prefix_length(suffix, leaf_suffix), root, b""
        while type(node := parent[edge]) is tuple and node[0] < lcp:
            parent, edge = node[1], suffix[node[0] : node[0] + 1]
        if type(node) is list or node[0] > lcp:
            node = parent[edge] = (lcp, {leaf_suffix[lcp : lcp + 1]: node})
        node[1][suffix[lcp : lcp + 1]] = [index]

    stack = [(root[b""], 0)]
    while stack:
        node, lcp = stack.pop()
        if type(node) is list:
            yield node[0], lcp
            yield from ((index, len(suffixes[index])) for index in node[1:])
        else:
            depth, children = node
            first_edge, *other_edges = sorted(children)
            stack += [(children[edge], depth) for edge in reversed(other_edges)] + [
                (children[first_edge], lcp)
            ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )
