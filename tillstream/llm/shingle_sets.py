"""Task-local steps of the Jaccard join: ordered shingle sets, prefix filtering and verification.

Prefix lengths adapt as in Wang, Li and Feng, "Can we beat the prefix filtering?" (2012). If two
sets in the same global order share ``overlap`` shingles, their prefixes of length
``size - overlap + m`` share at least ``m``, for any ``m`` up to ``overlap``. A longer prefix costs
more lookups, but requires more matches and so leaves fewer candidates to verify.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.ragged import Ragged
from tillstream.llm.words import Words, hash_shingles

MAX_MATCHES = 8

# Expected fraction of candidates that remain after each additional required match.
_CANDIDATE_SURVIVAL_RATE = 0.25
_LEVELS_PER_DOUBLING = 8
_LEVEL_SHIFT = np.uint64(56)


def hash_text_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the hashed word shingles of each text, after ASCII lowercasing."""
    text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
    return hash_shingles(Words.between_spaces(text_bytes).hashes(), shingle_size)


def get_counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map shingles to document frequency counters. ``num_counters`` must be a power of two."""
    return hashes.view(np.int64) & (num_counters - 1)


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte log-scale levels, after subtracting the collision baseline."""
    levels = _LEVELS_PER_DOUBLING * np.log2(counts - counts.min() + 1, dtype=np.float32)
    return np.minimum(levels, 255).astype(np.uint8)


def build_ordered_sets(
    texts: pa.Array, shingle_size: int, levels: np.ndarray
) -> Ragged:
    """Return each text's distinct shingles, rarest first. The top byte is the frequency level."""
    shingles = hash_text_shingles(texts, shingle_size)
    level = levels[get_counter_indices(shingles.values, len(levels))].astype(np.uint64)
    return Ragged(
        level << _LEVEL_SHIFT | shingles.values >> np.uint64(8), shingles.offsets
    ).as_sets()


def ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def compute_adaptive_prefixes(
    sets: Ragged, threshold: Fraction
) -> tuple[Ragged, np.ndarray]:
    """Return each set's prefix and its required number of prefix matches.

    A shingle's level estimates its document frequency, and verifying a candidate costs the set's
    size. A prefix is extended while the next lookup costs less than the verification it saves.
    """

    def estimate_doc_frequency(shingles: np.ndarray) -> np.ndarray:
        return np.exp2((shingles >> _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING).astype(
            np.int64
        )

    sizes, rows = sets.lengths, np.arange(len(sets))
    min_overlap = ceil_fraction(sizes, threshold)
    max_unmatched = sizes - min_overlap
    min_matches = np.minimum(sizes, 1)
    base_prefixes = sets.take(rows, max_unmatched + min_matches)
    candidate_counts = base_prefixes.count(
        estimate_doc_frequency(base_prefixes.values)
    ).astype(float)
    active = rows
    for _ in range(1, MAX_MATCHES):
        active = active[min_matches[active] < min_overlap[active]]
        lookups = estimate_doc_frequency(
            sets.values[(sets.starts + max_unmatched + min_matches)[active]]
        )
        pruned_counts = (candidate_counts[active] + lookups) * _CANDIDATE_SURVIVAL_RATE
        should_extend = (
            lookups < (candidate_counts[active] - pruned_counts) * sizes[active]
        )
        active = active[should_extend]
        candidate_counts[active] = pruned_counts[should_extend]
        min_matches[active] += 1
    return sets.take(rows, max_unmatched + min_matches), min_matches


@dataclass
class TileJoin:
    """In-memory similarity self-join over a bounded number of non-empty ordered sets."""

    sets: Ragged
    threshold: Fraction

    def __post_init__(self):
        _, self._matches = compute_adaptive_prefixes(self.sets, self.threshold)
        distinct, codes = np.unique(self.sets.values, return_inverse=True)
        self._codes, self._sizes = Ragged(codes, self.sets.offsets), self.sets.lengths
        self._absent = len(codes) + MAX_MATCHES
        self._place = np.full(len(distinct), self._absent)

    def partners(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size, prefix and overlap filters for ``probe``."""
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        min_overlap = ceil_fraction(
            probe_size + sizes, self.threshold / (1 + self.threshold)
        )
        size_mask = min_overlap <= np.minimum(probe_size, sizes)
        candidates = candidates[size_mask]
        sizes = sizes[size_mask]
        min_overlap = min_overlap[size_mask]
        if not len(candidates):
            return candidates

        probe_codes = self._codes.values[self._codes.offsets[probe] :][:probe_size]
        self._place[probe_codes] = np.arange(probe_size)
        min_matches = np.minimum(self._matches[probe], self._matches[candidates])
        prefixes = self._codes.take(candidates, sizes - min_overlap + min_matches)
        probe_prefix_lengths = np.repeat(
            probe_size - min_overlap + min_matches, prefixes.lengths
        )
        prefix_mask = (
            prefixes.count(self._place[prefixes.values] < probe_prefix_lengths)
            >= min_matches
        )
        candidates = candidates[prefix_mask]
        min_overlap = min_overlap[prefix_mask]
        candidate_sets = self._codes.take(candidates)
        overlap = candidate_sets.count(self._place[candidate_sets.values] < probe_size)
        self._place[probe_codes] = self._absent
        return candidates[overlap >= min_overlap]

    def links(
        self, num_probes: int, other_groups: Ragged | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each of the first ``num_probes`` sets, with its later similar sets.

        ``other_groups`` lists each set's other join groups. Pairs that share one are skipped here.
        """
        for probe in range(num_probes):
            candidates = np.arange(probe + 1, len(self.sets))
            if other_groups is not None:
                probe_groups = other_groups.values[
                    other_groups.offsets[probe] : other_groups.offsets[probe + 1]
                ]
                candidates = candidates[
                    other_groups.count(np.isin(other_groups.values, probe_groups))[
                        candidates
                    ]
                    == 0
                ]
            yield probe, self.partners(probe, candidates)

    def classes(self, num_probes: int) -> np.ndarray:
        """Label each set with the smallest index in its connected component under ``links``.

        Already connected sets are not compared, so a cluster of near-duplicates costs one probe.
        """
        roots = np.arange(len(self.sets))
        for probe in range(num_probes):
            candidates = probe + 1 + np.flatnonzero(roots[probe + 1 :] != roots[probe])
            if len(candidates) and len(matches := self.partners(probe, candidates)):
                merged_roots = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return roots
