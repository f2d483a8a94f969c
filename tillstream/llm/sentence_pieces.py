"""SentencePiece encoding (an Aho-Corasick automaton with a single Viterbi pass) and decoding.

The automaton scans a text once. At each position its output links list every piece that ends
there, and each match relaxes that position's best score. This is sufficient for a unigram model.

A BPE model's scores are merge ranks, so their sum is meaningless. However, a sequence of pieces is
a valid BPE tokenization if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The same pass therefore allows only valid pairs, which leaves
a single path. For both model types the ids match those of the SentencePiece library, which is used
to read the model file.
"""

import functools
import math
import re
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillstream.llm.batches import (
    Batches,
    bounded_slices,
    select_id_and_text,
    map_batches,
    split_text_batches,
)
from tillstream.llm.ragged import Ragged, lengths_to_offsets
from tillstream.llm.tokenizing import CachedWordEncoder, broadcast_tokenizer

# SentencePiece's space marker, and the unknown piece's penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true when the ids decode to the original text, which always holds if the model
    has byte fallback and does not normalise. To guarantee this, such models encode a literal U+2581
    as bytes rather than as a space. Null or empty text has no ids. Rows are independent: duplicates
    and rows with a null id are encoded normally, extra columns are ignored, and empty input gives
    empty output. Ties between paths are broken in favour of the longer last piece.
    """
    definition = broadcast_tokenizer(documents.sparkSession, model)

    def encode(batches: Batches) -> Iterator[list]:
        for batch in split_text_batches(batches):
            codec = load_codec(definition.value)
            ids = codec.encode(batch["text"])
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield [batch["doc_id"], ids.to_lists(), ids.lengths, round_trip]

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(select_id_and_text(documents), encode, schema)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string, and control pieces are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece; invalid UTF-8 bytes become U+FFFD.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, model)

    def decode(batches: Batches) -> Iterator[list]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for rows in bounded_slices(4 * lengths.astype(np.int64)):
                values = batch["ids"][rows].flatten().fill_null(-1).to_numpy()
                ids = Ragged(values, lengths_to_offsets(lengths[rows]))
                yield [batch["doc_id"][rows], load_codec(definition.value).decode(ids)]

    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(ids_df, decode, "doc_id long, text string")


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces with failure and output links. State 0 is the root.

    ``piece[s]`` is the id of the piece matching state ``s``'s prefix, if any, and ``depth[s]`` is
    the prefix length. ``output[s]`` is the state of the longest piece that is a proper suffix of
    that prefix, or 0.
    """

    def __init__(self, vocab: Mapping[str, int]):
        self.edges = [{}]
        self.piece = [None]
        self.depth = [0]
        for text, piece in vocab.items():
            state = 0
            for character in text:
                if character not in self.edges[state]:
                    self.edges[state][character] = len(self.edges)
                    self.edges.append({})
                    self.piece.append(None)
                    self.depth.append(self.depth[state] + 1)
                state = self.edges[state][character]
            self.piece[state] = piece

        self.failure, self.output = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque(self.edges[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                self.output[state] = (
                    self.output[suffix] if self.piece[suffix] is None else suffix
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.edges[state]:
            state = self.failure[state]
        return self.edges[state].get(character, 0)


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE model."""

    def __init__(self, definition: bytes):
        model = self._model = SentencePieceProcessor(model_proto=definition)
        self._unknown = model.unk_id()
        self._scores = [model.get_score(piece) for piece in range(len(model))]
        self._ids = {}
        self._byte_ids = {}
        self._surfaces = []
        for piece in range(len(model)):
            text = model.id_to_piece(piece).replace(SPACE_MARK, " ")
            if model.is_byte(piece):
                self._byte_ids[byte := int(text[1:-1], 16)] = piece
                self._surfaces.append(bytes([byte]))
            elif (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                self._surfaces.append(model.decode([piece]).encode())
            else:
                self._ids[text] = piece
                self._surfaces.append(text.encode())
        self._spellings = Ragged.of_lists(self._surfaces, np.uint8)
        self._unknown_score = (
            min(self._scores[i] for i in self._ids.values()) - UNKNOWN_PENALTY
        )
        self._automaton = AhoCorasickAutomaton(self._ids)
        self._merges = not _is_unigram(model)
        self._stay_apart = functools.lru_cache(maxsize=1 << 17)(self._merges_keep_apart)

        self._prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        probe = " A  ﬁ\té\n"
        self._normalises = self._normalised(probe) != self._prefix + probe
        # Split text only at boundaries that no piece spans. Without byte fallback, consecutive
        # unknown characters form a single piece, which may contain tabs and newlines.
        inner_whitespace = set(re.findall(r"(?<=\S)[ \t\n]", "\r".join(self._ids)))
        separators = "".join(set(" \t\n" if self._byte_ids else " ") - inner_whitespace)
        self._memo = CachedWordEncoder(
            lambda words: list(map(self.segment, words)), separators.encode()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._normalises:
            prepared = [self._normalised(text) for text in texts.to_pylist()]
        else:
            prepared = [text and self._prefix + text for text in texts.to_pylist()]
        ids = self._memo.encode(pa.array(prepared, pa.string()))
        return Ragged(ids.values.astype(np.int32), ids.offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._spellings))
        pieces = self._spellings.take(np.where(in_vocab, ids.values, self._unknown))
        text_bytes = Ragged(pieces.values, pieces.offsets[ids.offsets])
        texts = (text.tobytes().decode(errors="replace") for text in text_bytes)
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def segment(self, text: str) -> list[int]:
        """Return the piece ids on the Viterbi path through already normalised text."""
        automaton = self._automaton
        scores = self._scores
        unk_id = self._unknown
        pieces = automaton.piece
        depth = automaton.depth
        output = automaton.output
        is_bpe = self._merges
        is_valid_pair = self._stay_apart
        # For each position: the best path's score, its last piece, and that piece's start offset.
        paths, state = [(0.0, unk_id, 0)], 0
        for end, character in enumerate(text, 1):
            state = automaton.step(state, character)
            best = (-math.inf, unk_id, end - 1)
            match = output[state] if pieces[state] is None else state
            while match:
                piece, start = pieces[match], end - depth[match]
                score, prev, _ = paths[start]
                if score + scores[piece] > best[0] and (
                    not is_bpe or is_valid_pair(prev, piece)
                ):
                    best = (score + scores[piece], piece, start)
                    if is_bpe:
                        break
                match = output[match]
            if (
                character not in self._ids
                and paths[-1][0] + self._unknown_score > best[0]
            ):
                best = (paths[-1][0] + self._unknown_score, unk_id, end - 1)
            paths.append(best)
        return self._backtrack(text, paths)

    def _backtrack(self, text: str, paths: list[tuple]) -> list[int]:
        ids, end = [], len(text)
        while end:
            _, piece, end = paths[end]
            if piece != self._unknown:
                ids.append(piece)
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            elif ids[-1:] != [piece]:
                ids.append(piece)
        return ids[::-1]

    def _merges_keep_apart(self, prev: int, piece: int) -> bool:
        """Check whether running BPE on two adjacent pieces' characters yields the same pieces."""
        pair = [self._surfaces[i].decode() for i in (prev, piece) if i != self._unknown]
        symbols = list("".join(pair))
        while True:
            merged_ids = (
                self._ids.get(left + right) for left, right in zip(symbols, symbols[1:])
            )
            merges = [
                (-self._scores[i], pos)
                for pos, i in enumerate(merged_ids)
                if i is not None
            ]
            if not merges:
                return symbols == pair
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _normalised(self, text: str) -> str:
        return self._model.normalize(text).replace(SPACE_MARK, " ")


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except (RuntimeError, ValueError):
        return False
    return True


@functools.lru_cache(maxsize=1)
def load_codec(definition: bytes) -> SentencePieceCodec:
    """Load the codec for a serialized model, cached across tasks in each Python worker."""
    return SentencePieceCodec(definition)
