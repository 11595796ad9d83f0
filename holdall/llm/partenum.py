"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and a bounded Hamming distance. Sizes are grouped into bands, and a
pair is matched in the band of its smaller set. For each band, the element domain is partitioned
into enough parts that at least one contains at most `tolerated` of a pair's differences. Each part
is subdivided into `cells`. A signature hashes a set's elements in all but `tolerated` cells of one
part. Every such combination of cells is enumerated, so similar sets share at least one signature.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from holdall.llm.arrays import (
    group_sums,
    salted_hash,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
    run_offsets,
    scale,
    exclusive_prefix_sums,
)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, grouped by (set, size band).

    `values` has one row per part and one column per cell combination. The other arrays have one
    entry per group: its set index (`visitors`), its row count (`parts`), and the maximum Hamming
    distance to a matching set in that band (`max_differences`).
    """

    values: np.ndarray
    visitors: np.ndarray
    parts: np.ndarray
    max_differences: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard similarity of at least `percent` percent.

    Uses `spare_parts` times the number of parts needed to guarantee a shared signature. The slack
    lets a set drop its most frequent signatures, such as those from empty cells and boilerplate.
    """

    percent: int = 75
    cells: int = 3
    tolerated: int = 1
    spare_parts: float = 1.25

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 <= self.tolerated < self.cells):
            raise ValueError("Need 0 < percent <= 100 and 0 <= tolerated < cells.")
        if self.spare_parts < 1:
            raise ValueError(
                "With spare_parts under 1, similar sets may share no signature."
            )

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute all signatures for concatenated sets of uniformly hashed 64-bit elements."""
        set_ids, band_bounds = self._visits(sizes)
        set_sizes = sizes[set_ids]
        max_match_sizes = np.where(
            set_sizes <= band_bounds, set_sizes * 100 // self.percent, band_bounds
        )
        max_band_distances = self._max_differences(
            band_bounds, band_bounds * 100 // self.percent
        )
        min_parts = max_band_distances // (self.tolerated + 1) + 1
        n_parts = np.ceil(min_parts * self.spare_parts).astype(np.int64)

        members = elements[ranges(sizes_to_offsets(sizes)[set_ids], set_sizes)]
        cell_offsets = sizes_to_offsets(n_parts * self.cells)
        cell_ids = scale(members, np.repeat(n_parts * self.cells, set_sizes))
        cell_ids += np.repeat(cell_offsets[:-1], set_sizes)
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_sums, cell_ids, members)
        cell_sums = cell_sums.reshape(-1, self.cells)

        part_salts = salted_hash(
            np.repeat(band_bounds, n_parts), ranges(np.zeros_like(n_parts), n_parts)
        )
        cell_subsets = combinations(range(self.cells), self.cells - self.tolerated)
        values = [
            salted_hash(
                sum(cell_sums[:, cell] for cell in subset),
                salted_hash(part_salts, index),
            )
            for index, subset in enumerate(cell_subsets)
        ]
        max_distances = self._max_differences(set_sizes, max_match_sizes)
        return Signatures(np.stack(values, axis=1), set_ids, n_parts, max_distances)

    def prefixes(
        self, signatures: Signatures, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply prefix filtering and return the set indices and signatures to join on.

        Signatures are sorted by ascending `doc_freqs`, the number of corpus sets containing each.
        Those before a pair's first shared signature give a lower bound on its Hamming distance, so
        a prefix ends once that bound exceeds the maximum. Signatures unique to one set are dropped.
        """
        lower_bounds = self._proven_differences()
        n_unique = (doc_freqs == 1).sum(axis=1)
        budget = signatures.max_differences - group_sums(
            lower_bounds[n_unique], sizes_to_offsets(signatures.parts)
        )
        part_to_group = sizes_to_group_ids(signatures.parts)
        is_candidate = (doc_freqs > 1) & (budget >= 0)[part_to_group, None]

        part_ids = np.nonzero(is_candidate)[0]
        values = signatures.values[is_candidate]
        freq_order = np.lexsort(
            (values, doc_freqs[is_candidate], part_to_group[part_ids])
        )
        part_ids = part_ids[freq_order]
        values = values[freq_order]
        part_order = np.argsort(part_ids, kind="stable")
        n_unmatched = n_unique[part_ids]
        n_unmatched[part_order] += exclusive_prefix_sums(
            np.ones_like(part_ids), run_offsets(part_ids[part_order])
        )
        group_ids = part_to_group[part_ids]
        budget_used = exclusive_prefix_sums(
            lower_bounds[n_unmatched + 1] - lower_bounds[n_unmatched],
            run_offsets(group_ids),
        )
        in_prefix = budget_used <= budget[group_ids]
        return signatures.visitors[group_ids[in_prefix]], values[in_prefix]

    def _visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band upper bound (a power of two) of each (set, band) group."""
        band_bounds = 1 << np.arange(40)
        first_band = np.searchsorted(band_bounds, -(-sizes * self.percent // 100))
        n_bands = np.where(
            sizes > 0, np.searchsorted(band_bounds, sizes) - first_band + 1, 0
        )
        return sizes_to_group_ids(n_bands), band_bounds[ranges(first_band, n_bands)]

    def _max_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _proven_differences(self) -> np.ndarray:
        """Return a part's minimum number of differing cells for each unmatched signature count."""
        n_signatures = comb(self.cells, self.tolerated)
        max_unmatched = [
            n_signatures - comb(self.cells - n_differing, self.tolerated - n_differing)
            for n_differing in range(self.tolerated + 1)
        ]
        return np.searchsorted(max_unmatched, np.arange(n_signatures + 1))
