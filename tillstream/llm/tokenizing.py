"""Tokenize documents, caching the token ids of each distinct word."""

import functools
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.batches import Batches, split_text_batches
from tillstream.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 4096
_PROBE_TEXT = "It's 42  o'clock,\n\n said\tÉmile. (Twice!) \n"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return spark.sparkContext.broadcast(file.read_bytes())


class CachedWordEncoder:
    """Encodes texts word by word, caching about ``capacity`` bytes of words and token ids.

    Texts are split before each of the ``separators`` that follows a visible character. The result
    matches encoding the whole text, provided that no token spans such a boundary.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
        separators: bytes,
        capacity: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._is_separator = np.isin(np.arange(256), list(separators))
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of_lists([], ID_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        boundaries = self._word_bounds(text_bytes)
        words = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _word_bounds(self, text_bytes: Ragged) -> np.ndarray:
        data = text_bytes.values
        candidates = np.flatnonzero(data[2:] <= 0x20) + 2
        prev_byte = data[candidates - 1]
        lead_byte = data[candidates - 2]
        # Visible ASCII and the two-byte characters from U+00C0 onwards are never whitespace.
        is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[is_visible & self._is_separator[data[candidates]]]] = (
            True
        )
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any misses. ``words`` must be distinct."""
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._capacity
        ):
            self._forget_rare_words()
        # Build the hash table on the batch's words, which are the smaller side.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(words.take(misses))
        return cache_indices

    def _add(self, words: pa.Array) -> None:
        texts = words.cast(pa.string())
        ids = Ragged.of_lists([], ID_TYPE)
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = ids.followed_by(Ragged.of_lists(self._encode_words(batch), ID_TYPE))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = self._ids.followed_by(ids)
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int32)])

    def _forget_rare_words(self) -> None:
        """Evict the least used words down to half capacity. Offsets take 12 bytes per entry."""
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + ID_TYPE.itemsize * self._ids.lengths
            + 12
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained = np.sort(
            by_frequency[np.cumsum(sizes[by_frequency]) <= self._capacity // 2]
        )
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained] // 2 + 1


@functools.lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> CachedWordEncoder:
    """Build an encoder from ``tokenizers`` JSON, cached across tasks in each Python worker.

    Falls back to encoding whole texts if tokenization depends on the surrounding words.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = [_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)]
    for separators in (b" \t\n", b" "):
        word_encoder = CachedWordEncoder(encode, separators)
        if [ids.tolist() for ids in word_encoder.encode(pa.array(probes))] == encode(
            probes
        ):
            return word_encoder
    return CachedWordEncoder(encode, b"", capacity=0)


@dataclass(frozen=True)
class TokenChunks:
    """Document chunks, each with its document id, token offset, document length and token ids."""

    doc_ids: pa.Array
    starts: np.ndarray
    doc_tokens: np.ndarray
    ids: Ragged


def tokenize_and_chunk(
    batches: Batches, definition: bytes, eos_id: int, capacity: int
) -> Iterator[TokenChunks]:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``capacity``."""
    for batch in split_text_batches(batches):
        ids = load_tokenizer(definition).encode(batch["text"])
        doc_lengths = ids.lengths + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        chunks = Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id), lengths_to_offsets(lengths)
        )
        yield TokenChunks(
            batch["doc_id"].take(doc_indices), starts, doc_lengths[doc_indices], chunks
        )
