"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer maps bytes to piece ids. Composing it with a text gives a lattice, and the encoding
is that lattice's shortest path in the tropical (min-plus) semiring. A unigram model weights each
piece by its negative log probability. BPE has no such weights: a transition between two pieces
costs 0 if BPE can leave them adjacent and unmerged, and infinity otherwise, so the only finite
path is exactly the BPE segmentation.
"""

import os
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from perkmart.llm import batches, piece_model
from perkmart.llm.merge_rules import MergeRules
from perkmart.llm.normalization import (
    Normalizer,
    ProtectedSymbols,
    select_non_overlapping,
)
from perkmart.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Unigram log-probability penalty for an unknown character, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
# This byte never occurs in UTF-8, so no piece contains it.
_SEPARATOR = b"\xff"
_ID_BYTES = 4
_MAX_CACHE_BYTES = 4 << 20


class Transducer:
    """A model's normaliser, pieces and byte fallback, compiled into a single transducer.

    The normaliser is deterministic, so each text has one path through it, and only that path is
    composed with the pieces. Whitespace escaping is built into the pieces, which match spaces
    directly. A literal U+2581 in the input uses byte fallback, so decoding preserves it.

    User-defined pieces are never split. Models without byte fallback still get byte arcs, but each
    consecutive run of them emits a single unknown token id.
    """

    def __init__(self, model: PieceModel):
        self.end_id = model.end_id
        self.size = len(model.pieces)
        self.normalizer = Normalizer(model)
        self.unknown_id = None
        pieces, kinds = list(model.pieces), [piece.kind for piece in model.pieces]
        if BYTE not in kinds:
            self.unknown_id = kinds.index(UNKNOWN)
            pieces += [Piece(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256)]

        ids = {}
        scores = {}
        symbols = {}
        surfaces = []
        self.byte_ids = np.zeros(256, np.int32)
        for piece_id, (text, score, kind) in enumerate(pieces):
            text = text.replace(_SPACE_MARK, " ")
            if kind == BYTE:
                self.byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            else:
                surface_by_kind = {
                    NORMAL: text,
                    USER_DEFINED: text,
                    UNKNOWN: _UNKNOWN_TEXT,
                }
                surfaces.append(surface_by_kind.get(kind, "").encode())
            if kind == NORMAL:
                ids[text], scores[text] = piece_id, score
            elif kind == USER_DEFINED:
                symbols[text.encode()] = np.int32(piece_id).tobytes()
        self.surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array(list(map(len, surfaces)), np.int32)
        self.is_character = np.array([len(piece.text) == 1 for piece in pieces])

        self.weights = np.zeros(len(pieces))
        self.merge_rules = None
        if model.algorithm == piece_model.BPE:
            self.merge_rules = MergeRules(ids, scores, len(pieces))
        else:
            self.weights[list(ids.values())] = np.negative(list(scores.values()))
            lead_byte_ids = np.delete(self.byte_ids, np.s_[0x80:0xC0])
            self.weights[lead_byte_ids] = self.weights.max() + _FALLBACK_PENALTY
        self._compile({text.encode(): piece_id for text, piece_id in ids.items()})
        self.symbols = ProtectedSymbols(symbols)
        self._fixed = [
            pa.array(list(column), pa.binary())
            for column in (symbols, symbols.values())
        ]
        self._words, self._paths = self._fixed

    def _compile(self, pieces: dict[bytes, int]) -> None:
        """Build a trie of piece prefixes. Arc n consumes one byte and leads to state n + 1."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        states = {prefix: state_id for state_id, prefix in enumerate([b"", *prefixes])}
        self.arcs = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.outputs = np.array([pieces.get(prefix, -1) for prefix in states], np.int32)

        # Every path returns to the start state between two bytes never adjacent in any piece.
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for pair in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self.separable[tuple(pair)] = False

    def _compose(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice, returning each arc's start offset in ``data`` and its output id."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches = []
        needs_fallback = np.ones(len(data), bool)
        while len(starts):
            states = (
                self.arcs.get_indexer(states * 256 + data[starts + len(matches)]) + 1
            )
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            ids = self.outputs[states]
            accepting = np.flatnonzero(ids >= 0)
            matches.append((starts[accepting], ids[accepting]))
        starts, ids = map(np.concatenate, zip(*matches))
        needs_fallback[starts[self.is_character[ids]]] = False
        fallback_starts = np.flatnonzero(needs_fallback)
        return np.append(starts, fallback_starts), np.append(
            ids, self.byte_ids[data[fallback_starts]]
        )

    def _shortest_paths(self, words: pa.Array) -> pa.Array:
        """Return each word's piece ids as bytes, using a Viterbi search vectorised across words.

        With BPE only one finite path reaches each position, so for both model types it is enough
        to store the last piece of the best path to each position.
        """
        data, bounds = batches.flatten_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR)
        )
        positions = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        starts, ids = self._compose(data)
        depths = positions[starts].astype(np.min_scalar_type(positions.max()))
        order = np.argsort(depths, kind="stable")
        starts, ids = starts[order], ids[order]

        distances = np.full(len(data) + 1, np.inf)
        last_piece = np.full(len(data) + 1, len(self.lengths), np.int32)
        distances[bounds] = 0
        for lo, hi in pairwise(
            batches.lengths_to_offsets(np.bincount(depths)).tolist()
        ):
            src, piece = starts[lo:hi], ids[lo:hi]
            dst = src + self.lengths[piece]
            distance = distances[src] + self.weights[piece]
            improved = distance < distances[dst]
            if self.merge_rules:
                improved &= self.merge_rules.stay_apart(last_piece[src], piece)
            improved = np.flatnonzero(improved)
            distances[dst[improved]], last_piece[dst[improved]] = (
                distance[improved],
                piece[improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        ends = bounds[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self.lengths[last_piece[ends]]
            ends = ends[positions[ends] > 0]
        piece_ends = np.flatnonzero(on_path)
        return batches.binary_array(
            last_piece[piece_ends], np.searchsorted(piece_ends, bounds) * _ID_BYTES
        )

    def _paths_of(self, words: pa.Array) -> pa.Array:
        """Return each word's shortest path, cached so workers rarely recompute common words."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words, self._paths = self._fixed
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._paths = pa.concat_arrays(
                [self._paths, self._shortest_paths(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._paths.take(cache_idx)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark the boundaries shared by all paths. Each user-defined piece is its own segment."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        spans = self.symbols.find(data, offsets)
        for start, end in spans.T[select_non_overlapping(*spans)].tolist():
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        return is_boundary[:-1]

    def _without_bytes(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_byte = ids >= self.size
        follows_byte = np.append(False, is_byte)
        follows_byte[offsets] = False
        keep_mask = ~(is_byte & follows_byte[:-1])
        return (
            np.where(is_byte, self.unknown_id, ids)[keep_mask],
            batches.lengths_to_offsets(keep_mask)[offsets],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = batches.flatten_bytes(self.normalizer(texts))
        words = batches.Words(
            data, offsets, np.ones(len(data), bool), self._cuts(data, offsets)
        )
        ids, starts = batches.flatten_bytes(
            self._paths_of(words.vocabulary).take(words.codes)
        )
        encoded = ids.view(np.int32), starts[words.bounds] // _ID_BYTES
        return encoded if self.unknown_id is None else self._without_bytes(*encoded)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Each id maps to exactly one surface form."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        surfaces = self.surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        data, starts = batches.flatten_bytes(surfaces.fill_null(_UNKNOWN_TEXT.encode()))
        bounds = starts[
            batches.lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
        ]
        prefix = self.normalizer.prefix
        buffer = data.tobytes()
        texts = [
            buffer[start:end].removeprefix(prefix)
            for start, end in pairwise(bounds.tolist())
        ]
        decoded = [text.decode(errors="replace") for text in texts]
        return pa.array(
            decoded, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def read_model(
    spark: SparkSession, model_path: str | None = None
) -> piece_model.PieceModel:
    """Read a model from any Spark-readable path, defaulting to the one in TOKENIZER_DIR."""
    if model_path is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
        ) as file:
            return piece_model.parse_model(file.read())
    content = spark.read.format("binaryFile").load(model_path).first().content
    return piece_model.parse_model(bytes(content))


def load_transducer(spark: SparkSession, model_path: str | None = None) -> Transducer:
    """Load a model with :func:`read_model` and compile it into a transducer."""
    return Transducer(read_model(spark, model_path))


def encode(
    docs: DataFrame, transducer: Transducer, keep_text: bool = True
) -> DataFrame:
    """Add ``token_ids`` and a ``round_trip`` flag for whether they decode back to ``text``.

    Each row is encoded independently, without truncation or BOS/EOS tokens. Null text gives null
    ids and empty text gives an empty array; both pass the round-trip check. The check fails only
    if normalisation changes the text, or a character has neither a piece nor byte fallback.

    Ties between paths are broken by the longest final piece. Duplicate rows get identical ids, and
    empty input returns no rows. Other columns pass through unchanged, including nulls, unless an
    output column with the same name overwrites them.
    """
    shared_transducer = batches.share(docs.sparkSession, transducer)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"]
        ids, offsets = shared_transducer.value.encode(texts)
        token_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )
        return [
            token_ids,
            pc.equal(shared_transducer.value.decode(token_ids), texts).fill_null(True),
        ]

    schema = "token_ids array<int>, round_trip boolean"
    return batches.add_columns(docs, schema, encode_batch, keep_source=keep_text)


def decode(df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array gives null text.

    Control tokens produce no text. Null and unknown ids become U+2047, and invalid UTF-8 U+FFFD.
    """
    shared_transducer = batches.share(df.sparkSession, transducer)
    return batches.add_columns(
        df,
        "text string",
        lambda batch: [shared_transducer.value.decode(batch["token_ids"])],
        "token_ids",
    )
