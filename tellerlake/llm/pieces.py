"""Encode texts as SentencePiece ids with the `tokenizers` library, and decode ids back to text.

Most words repeat, so each worker caches them and segments only a batch's cache misses, on multiple threads. The
`sentencepiece` library segments the same words as a parity check, which cheaply verifies every word of every document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tellerlake.llm.corpus import coalesce_empty
from tellerlake.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tellerlake.llm.words import slice_batches, utf8_bytes

# Larger batches have proportionally fewer distinct words, but a batch needs about 20x its size in memory.
BATCH_BYTES = 2 * 2**20
# Words are concatenated into runs of this many to amortize the libraries' per-string overhead.
WORDS_PER_RUN = 32
NUM_THREADS = 2
# Each worker caches the ids of roughly the first this many distinct words, which covers all the common ones.
WORD_CACHE_SIZE = 300_000

_SPACE = ord(" ")


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file from any filesystem that Spark can read."""
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


class Decoder:
    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(text[3:5])
            return (
                {UNKNOWN: model.unknown_surface, CONTROL: ""}
                .get(kind, text.replace(SPACE_MARKER, " "))
                .encode()
            )

        self._surfaces = pa.array(
            [piece_to_bytes(piece.text, piece.kind) for piece in model.pieces],
            pa.large_binary(),
        )
        self._strips_prefix = model.adds_prefix

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        data, piece_offsets = utf8_bytes(
            self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        texts = (
            self._text(data[start:end].tobytes())
            for start, end in pairwise(piece_offsets[offsets])
        )
        return pa.array(
            list(texts), pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _text(self, data: bytes) -> str:
        data = data.removeprefix(b" ") if self._strips_prefix else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


class Encoder:
    def __init__(self, model: PieceModel, segmenter: Tokenizer) -> None:
        self._segmenter = segmenter
        self._original = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )
        self._original_segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model.without_normalizer()
        )
        self._cleaner = (
            normalizers.Sequence(steps) if (steps := model.cleaning_steps()) else None
        )
        self._prefix = " " if model.adds_prefix else ""
        self._by_word = model.keeps_words_apart
        piece_texts = [
            piece.text if piece.kind in (NORMAL, USER_DEFINED) else ""
            for piece in model.pieces
        ]
        self._starts_marked = np.array(
            [text.startswith(SPACE_MARKER) for text in piece_texts]
        )
        self._ends_marked = np.array(
            [text.endswith(SPACE_MARKER) for text in piece_texts]
        )
        self._known = self._segment(pa.array([" "], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's ids and whether they match the `sentencepiece` output."""
        normalized, normalization_matches = self._normalize(texts.cast(pa.string()))
        words, word_offsets = self._words(normalized)
        words = words.dictionary_encode()
        encoded_words = self._look_up(words.dictionary).take(words.indices)
        ids = pa.ListArray.from_arrays(
            encoded_words["ids"].offsets.take(word_offsets), encoded_words["ids"].values
        )
        mismatch_offsets = np.searchsorted(
            pc.indices_nonzero(encoded_words["differs"]).to_numpy(), word_offsets
        )
        return ids, normalization_matches & (np.diff(mismatch_offsets) == 0)

    def _look_up(self, words: pa.LargeStringArray) -> pa.RecordBatch:
        """Return the `_segment` results for distinct words, using the cache where possible."""
        indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        cache, is_miss = self._known, indices < 0
        if is_miss.any():
            indices[is_miss] = len(cache) + np.arange(is_miss.sum())
            cache = pa.concat_batches([cache, self._segment(words.filter(is_miss))])
        if len(self._known) < WORD_CACHE_SIZE:
            self._known = cache
        return cache.drop_columns("word").take(indices)

    def _normalize(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return the normalized texts, with spaces instead of markers, and whether each matches `sentencepiece`."""
        cleaned = (
            pa.array(map(self._cleaner.normalize_str, texts.to_pylist()), pa.string())
            if self._cleaner
            else texts
        )
        prefixed = pc.if_else(
            pc.equal(cleaned, ""),
            "",
            pc.binary_join_element_wise(self._prefix, cleaned, ""),
        )
        normalized = pc.replace_substring(prefixed, SPACE_MARKER, " ")
        if not self._cleaner:
            return normalized, np.ones(len(texts), bool)
        expected = [
            self._original.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return normalized, pc.equal(
            normalized, pa.array(expected, pa.string())
        ).to_numpy(zero_copy_only=False)

    def _words(self, texts: pa.StringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return the words, including their leading spaces, and each text's offset into the word array."""
        data, offsets = utf8_bytes(texts)
        is_space = (data == _SPACE) & self._by_word
        starts = _word_offsets(is_space, is_space, offsets)
        return _to_string_array(data, starts), np.searchsorted(starts, offsets)

    def _segment(self, words: pa.LargeStringArray) -> pa.RecordBatch:
        """Return each `word` with its `ids` and a `differs` flag for mismatches with `sentencepiece`."""
        data, offsets = utf8_bytes(words)
        # Two words can be concatenated in a run only if the space between them marks an unambiguous word boundary.
        can_concat = (
            (data[offsets[:-1]] == _SPACE)
            & (data[offsets[:-1] - 1] != _SPACE)
            & self._by_word
        )
        can_concat[::WORDS_PER_RUN] = False
        runs = pc.replace_substring(
            _to_string_array(data, offsets[np.append(~can_concat, True)]),
            " ",
            SPACE_MARKER,
        ).to_pylist()

        segmented, mismatches = [], []
        for i in range(0, len(runs), 1024):
            actual = [
                encoding.ids
                for encoding in self._segmenter.encode_batch_fast(
                    runs[i : i + 1024], False, False
                )
            ]
            expected = self._original_segmenter.encode(
                runs[i : i + 1024], num_threads=1
            )
            segmented.append(ids := self._cut_into_words(actual))
            if actual == expected:
                mismatches.append(np.zeros(len(ids), bool))
            else:
                mismatches.append(
                    [
                        a != b
                        for a, b in zip(
                            ids, self._cut_into_words(expected), strict=True
                        )
                    ]
                )
        columns = {
            "word": words,
            "ids": pa.concat_arrays(segmented),
            "differs": np.concatenate(mismatches),
        }
        return pa.record_batch(columns)

    def _cut_into_words(self, runs: list[list[int]]) -> pa.ListArray:
        runs = pa.array(runs, pa.list_(pa.int32()))
        ids = runs.values.to_numpy()
        starts = _word_offsets(
            self._starts_marked[ids] & self._by_word,
            self._ends_marked[ids],
            runs.offsets.to_numpy(),
        )
        return pa.ListArray.from_arrays(starts.astype(np.int32), runs.values)


def _word_offsets(
    starts_with_space: np.ndarray, ends_with_space: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return word offsets in bytes or pieces, plus the end offset. A word starts at each boundary or run of spaces."""
    is_start = np.append(starts_with_space, True)
    is_start[1:-1] &= ~ends_with_space[:-1]
    is_start[boundaries] = True
    return np.flatnonzero(is_start)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def encode_documents(
    docs: DataFrame, model: PieceModel, threads: int = NUM_THREADS
) -> DataFrame:
    """Return `doc_id`, `piece_ids`, `n_pieces`, `has_parity` and `round_trips` for each row of `docs`.

    `has_parity` is true if `sentencepiece` produces the same ids, and `round_trips` if they decode to the original
    text. The round trip fails if normalization changes the text, or if it contains `SPACE_MARKER`, which decodes as a
    space. Special token strings in a text are treated as plain text. `threads` is the thread count per Python worker.

    Texts are not truncated, and null or empty texts have no pieces. Null and duplicate document ids do not affect
    encoding. Empty input returns an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.serialized, model.segmenter().to_str())
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        model = PieceModel.parse(model_bc.value[0])
        encoder = Encoder(model, Tokenizer.from_str(model_bc.value[1]))
        decoder = Decoder(model)
        for batch in slice_batches(batches, BATCH_BYTES):
            ids, has_parity = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": ids,
                    "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                    "has_parity": has_parity,
                    "round_trips": pc.equal(decoder.decode(ids), batch["text"]),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(coalesce_empty("text")).alias("text"),
    )
    schema = "doc_id long, piece_ids array<int>, n_pieces long, has_parity boolean, round_trips boolean"
    return texts.mapInArrow(encode, schema)


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text. Null input returns null, and an out-of-vocabulary id fails the job.

    Control pieces and null ids are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = Decoder(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return decode(piece_ids)
