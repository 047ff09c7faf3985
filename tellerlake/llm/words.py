"""Words of Arrow string arrays as 64-bit hashes, for use inside tasks. A word is a run without ASCII white space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take a few dozen bytes per byte of text, and at this size they stay in the processor's cache.
SLICE_BYTES = 2**19

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of several texts, end to end. Those of text `i` lie between `offsets[i]` and `offsets[i + 1]`."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def by_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each slice has at most `size` bytes of `text` besides its last one."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2]
    return Words(
        _hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Cut each span into chunks of eight bytes, hash each chunk with its place in the span, and add the hashes."""
    chunk_at = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    spans = np.repeat(np.arange(len(starts)), chunk_counts)
    passed = (np.arange(len(spans)) - first_chunks[spans]) << 3
    sizes = np.minimum(lengths[spans] - passed, 8)
    chunks = chunk_at[starts[spans] + passed] << (64 - 8 * sizes).view(np.uint64)
    return np.add.reduceat(
        mix64(chunks + (passed + sizes).view(np.uint64) * GOLDEN_GAMMA), first_chunks
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` neighbouring values along the last axis, which depends on their order."""
    count = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :count]
    for place in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[..., place : place + count]
    return mix64(combined)
