"""Candidate filtering and exact verification for the size-aware set join, within a single task.

The join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(SIGMOD 2018), applied to prefixes. With shingles ordered by ascending frequency, two similar sets
share two shingles within their short prefixes. A *light* (small) set enumerates the two-element
subsets of its prefix and is paired with the light sets that share one of them. A *heavy* (large)
set would have too many subsets, so it scans the inverted list of each prefix shingle instead.
The term *signature* covers both a subset and a single shingle.

A batch of sets has the columns `size`, `n_shared` (the number of shingles that also occur in other
sets) and `prefix` (the shared shingles in the set's prefix).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spreadscout.llm import arrays

Numbers = TypeVar("Numbers", np.ndarray, Column)


class Postings(NamedTuple):
    """Inverted index entries, each with a signature, its set's row and an overlap bound.

    `reach` is the maximum possible overlap with a set whose first match is on this signature.
    """

    signature: np.ndarray
    row: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold (`percent`) and the minimum size of a heavy set (`boundary`)."""

    percent: int
    boundary: int = 0

    def suffices(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with any similar set."""
        return -(-self.percent * sizes // 100)

    def postings(self, sets: pa.RecordBatch) -> Postings:
        """Build subset postings for light sets and shingle postings for sets a heavy set may match."""
        sizes = sets["size"].to_numpy()
        n_shared = sets["n_shared"].to_numpy()
        lengths = arrays.list_lengths(sets["prefix"])
        shingles = _flatten_hashes(sets["prefix"])
        rows = arrays.parent_indices(lengths)
        positions = arrays.concat_ranges(0, lengths)
        remaining = n_shared[rows] - positions
        # A single-shingle set has no two-element subsets, so index it by its shingle.
        needs_singles = (100 * sizes >= self.percent * self.boundary) | (sizes == 1)
        single_idx = np.flatnonzero(
            needs_singles[rows] & (remaining >= self.least_overlap(sizes)[rows])
        )
        n_preceding = np.where(sizes[rows] < self.boundary, positions, 0)
        second_idx = arrays.parent_indices(n_preceding)
        first_idx = arrays.concat_ranges(
            np.arange(len(positions)) - positions, n_preceding
        )
        subset_hashes = arrays.combine_hashes(shingles[first_idx], shingles[second_idx])
        return Postings(
            np.concatenate([shingles[single_idx], subset_hashes]).view(np.int64),
            np.concatenate([rows[single_idx], rows[second_idx]]),
            np.concatenate([remaining[single_idx], remaining[second_idx] + 1]),
        )

    def count_postings(self, sets: pa.RecordBatch) -> np.ndarray:
        """Return an upper bound on the number of postings for each set."""
        lengths = arrays.list_lengths(sets["prefix"])
        is_light = sets["size"].to_numpy() < self.boundary
        return np.where(is_light, lengths * (lengths + 1) // 2, lengths)


class Tile:
    """An inverted index by signature over sets that fit in one task, plus their `shared` shingles."""

    def __init__(self, sets: pa.RecordBatch, similarity: Similarity) -> None:
        self._similarity = similarity
        self._sizes = sets["size"].to_numpy()
        postings = similarity.postings(sets)
        order = np.argsort(postings.signature)
        self._rows = postings.row[order]
        self._reach = postings.reach[order]
        starts, lengths = arrays.find_runs(postings.signature[order])
        self._list_start, self._list_length = np.repeat(
            [starts, lengths], lengths, axis=1
        )
        self._by_row = np.argsort(self._rows, kind="stable")
        self._row_bounds = arrays.lengths_to_offsets(
            np.bincount(self._rows, minlength=len(sets))
        )
        shingles = sets["shared"].flatten().dictionary_encode()
        self._shingles = shingles.indices.to_numpy()
        self._n_shared = sets["n_shared"].to_numpy()
        self._shingle_bounds = arrays.lengths_to_offsets(self._n_shared)
        self._marked = np.zeros(len(shingles.dictionary), dtype=bool)

    def links_across(
        self, sides: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each row, the later matching rows from a different side, and their overlaps."""
        rows = np.arange(len(self._sizes))
        for row in rows:
            yield row, *self._partners(row, (rows > row) & (sides != sides[row]))

    def spanning_links(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows newly connected to an earlier row, and each one's component root.

        The root is the component's first row. Rows with the same label are already connected. Rows
        in the largest component are not probed, since their edges are found from the other endpoint.
        """
        _, first_rows, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_rows[inverse]
        unvisited = np.ones(len(roots), dtype=bool)
        while (pending := unvisited & (roots != np.bincount(roots).argmax())).any():
            row = pending.argmax()
            unvisited[row] = False
            neighbors, _ = self._partners(row, unvisited & (roots != roots[row]))
            if len(neighbors):
                is_merged = np.zeros(len(roots), dtype=bool)
                is_merged[roots[neighbors]] = is_merged[roots[row]] = True
                roots[is_merged[roots]] = is_merged.argmax()
        merged_rows = first_rows[roots[first_rows] != first_rows]
        return merged_rows, roots[merged_rows]

    def _partners(
        self, row: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible rows that meet the threshold with `row`, and their overlaps."""
        size = self._sizes[row]
        probe_idx = self._by_row[self._row_bounds[row] : self._row_bounds[row + 1]]
        hit_idx = arrays.concat_ranges(
            self._list_start[probe_idx], self._list_length[probe_idx]
        )
        max_overlap = np.minimum(
            self._reach[hit_idx],
            np.repeat(self._reach[probe_idx], self._list_length[probe_idx]),
        )
        hit_rows = self._rows[hit_idx]
        is_candidate = eligible[hit_rows] & self._similarity.suffices(
            max_overlap, size, self._sizes[hit_rows]
        )
        candidates = np.flatnonzero(np.bincount(hit_rows[is_candidate]))
        if not len(candidates):
            return candidates, candidates
        overlaps = self._overlaps(row, candidates)
        is_match = self._similarity.suffices(overlaps, size, self._sizes[candidates])
        return candidates[is_match], overlaps[is_match]

    def _overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self._shingles[
            self._shingle_bounds[row] : self._shingle_bounds[row + 1]
        ]
        lengths = self._n_shared[candidates]
        self._marked[row_shingles] = True
        hits = self._marked[
            self._shingles[
                arrays.concat_ranges(self._shingle_bounds[candidates], lengths)
            ]
        ]
        self._marked[row_shingles] = False
        return np.add.reduceat(
            hits, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def _flatten_hashes(hash_lists: pa.Array) -> np.ndarray:
    return hash_lists.flatten().to_numpy().view(np.uint64)
