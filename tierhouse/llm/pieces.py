"""SentencePiece encoding and decoding with seeded BPE-dropout.

Dropout exposes a model to multiple segmentations of the same word. Skipped merges are selected by hashing the seed, the
document id and the candidate merge, so the output is stable across reruns, task retries and repartitioning. Use a
different seed for each epoch. No shuffle is required.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tierhouse.llm.arrays import (
    decode_code_points,
    lengths_to_offsets,
    iter_batch_slices,
    to_utf8_buffer,
)
from tierhouse.llm.corpus import text_or_empty
from tierhouse.llm.merging import ABSORBED_SYMBOL, FIELD_BITS, INERT_SYMBOL, MergeRules

_WHITESPACE_MARKER = "▁"
_PROBE_TEXT = "  Unbelievably,\tthe ﬁrst 1024 internationalisations\n\U0001f9ec  "


class PieceModel:
    """A SentencePiece BPE model. It must use byte fallback and no normalisation, so that encoding can be lossless."""

    def __init__(self, path: str | Path):
        model = SentencePieceProcessor(model_file=str(path))
        self._unknown = model.unk_id()
        self._byte_pieces = np.full(256, self._unknown, np.int32)
        surfaces, vocab = [], {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(_WHITESPACE_MARKER, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_pieces[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                vocab[piece] = piece_id
        self._surfaces = surfaces

        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(len(surfaces))],
            return_inverse=True,
        )
        self._rules = MergeRules(
            [
                (vocab[piece[:split]], vocab[piece[split:]], piece_id, ranks[piece_id])
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            ]
        )
        # Lookup tables indexed by code point. The last entry of each table covers all higher code points.
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._characters = np.full(max(char_ids) + 2, INERT_SYMBOL, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())
        self._stands_alone = np.ones(len(self._characters), bool)
        self._stands_alone[
            [ord(char) for piece in vocab if len(piece) > 1 for char in piece]
        ] = False

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0.0)
        if (
            spans_words
            or probe_ids[0].as_py() != model.encode(_PROBE_TEXT)
            or self.decode(probe_ids)[0].as_py() != _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a lossless merge-type model whose pieces stay within words."
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its entry in `keys` to seed the dropout."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = to_utf8_buffer(prefixed_texts)
        code_points, char_offsets = decode_code_points(data)
        text_starts = np.searchsorted(char_offsets, text_offsets)

        is_space = code_points == ord(" ")
        is_standalone = self._stands_alone.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_standalone[1:] | is_standalone[:-1]
        )
        is_boundary[text_starts] = True
        word_offsets = np.flatnonzero(is_boundary)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, text_starts))
        )
        word_keys = keys[text_indices] + (
            (word_offsets[:-1] - text_starts[text_indices]) << FIELD_BITS
        ).view(np.uint64)

        ids = np.full(len(data), ABSORBED_SYMBOL, np.int32)
        ids[char_offsets] = self._rules.apply(
            self._characters.take(code_points, mode="clip"),
            word_offsets,
            dropout,
            word_keys,
        )
        fallback_starts = np.flatnonzero(ids == INERT_SYMBOL)
        for byte_index, min_lead_byte in enumerate((0, 0xC0, 0xE0, 0xF0)):
            positions = (
                fallback_starts[data[fallback_starts] >= min_lead_byte] + byte_index
            )
            ids[positions] = self._byte_pieces[data[positions]]
        piece_starts = np.flatnonzero(ids != ABSORBED_SYMBOL)
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_starts, text_offsets).astype(np.int32),
            ids[piece_starts],
        )

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = pieces.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        surfaces = pa.LargeListArray.from_arrays(
            offsets, pa.array(self._surfaces).take(ids)
        )
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in pc.binary_join(surfaces, b"").to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=pieces.is_null().to_numpy(zero_copy_only=False)
        )


def encode(
    documents: DataFrame, model: PieceModel, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `piece_ids` and `lossless` (whether the ids decode back to the text).

    Each candidate merge is skipped with probability `dropout`. At 0 the ids match the sentencepiece library, except
    that a literal U+2581 is encoded with byte fallback instead of being converted to a space. Null or empty texts
    produce no pieces, and long texts are never truncated. Rows with the same id (including null) and text produce the
    same pieces.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                doc_ids, texts, keys = batch[batch_slice].columns
                pieces = model.encode(texts, keys.to_numpy().view(np.uint64), dropout)
                lossless = pc.equal(model.decode(pieces), texts)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "piece_ids": pieces, "lossless": lossless}
                )

    doc_id = col("doc_id").cast("long")
    dropout_key = xxhash64(lit(seed).cast("long"), doc_id)
    keyed_texts = documents.select(
        doc_id, make_valid_utf8(text_or_empty()).alias("text"), dropout_key.alias("key")
    )
    return keyed_texts.mapInArrow(
        encode_batches, "doc_id long, piece_ids array<int>, lossless boolean"
    )


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of piece id arrays to text. Null arrays decode to null.

    Control pieces decode to the empty string, null or out-of-vocabulary ids to the model's unknown token, and invalid
    UTF-8 sequences to U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(pieces: pa.Array) -> pa.Array:
        return model.decode(pieces)

    return decode_udf(piece_ids)
