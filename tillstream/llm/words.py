"""Vectorized word splitting and shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillstream.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Fibonacci hashing constant: the odd number nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` index into ``vocabulary``.

    ``starts`` holds each word's byte offset in the concatenated texts.
    """

    codes: Ragged
    vocabulary: pa.Array
    starts: np.ndarray

    @classmethod
    def where(cls, text_bytes: Ragged, word_mask: np.ndarray) -> "Words":
        """Extract words as the maximal runs of bytes where ``word_mask`` is true."""
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[text_bytes.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
        words = (
            Ragged(text_bytes.values[word_mask], lengths_to_offsets(lengths))
            .to_binary()
            .dictionary_encode()
        )
        codes = Ragged(
            words.indices.to_numpy(), np.searchsorted(starts, text_bytes.offsets)
        )
        return cls(codes, words.dictionary, starts)

    @classmethod
    def between_spaces(cls, text_bytes: Ragged) -> "Words":
        """Split on ASCII whitespace: space, and tab through carriage return."""
        data = text_bytes.values
        return cls.where(text_bytes, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return Ragged(hashes[self.codes.values], self.codes.offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = hashes * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each window of ``shingle_size`` word hashes. Shorter non-empty rows give one shingle."""
    counts = np.where(
        words.lengths >= shingle_size,
        words.lengths - shingle_size + 1,
        words.lengths > 0,
    )
    starts = lengths_to_offsets(words.lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes = mix_hashes(hashes)
    return Ragged(
        hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
    )
