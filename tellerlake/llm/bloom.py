"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by aggregation and probed on executors.

A key's hash selects one block of eight 32-bit words and one bit in each word, so a probe touches a single cache line.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import row_struct
from tellerlake.sources.scratch import materialize

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the size of the collected and broadcast filter. Exceeding its capacity only raises the false positive rate.
MAX_FILTER_BYTES = 64 * 2**20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 4 * _WORDS_PER_BLOCK
_BIT_INDEX_WIDTH = 5
# SQL expression for the bit mask that `hash` selects in each word of a block.
_BIT_MASK_EXPRS = {
    f"word{i}": f"shiftleft(1, int(shiftright(hash, {_BIT_INDEX_WIDTH * i}) & 31))"
    for i in range(_WORDS_PER_BLOCK)
}


def _block_count(keys: DataFrame, max_bytes: int) -> int:
    target_bytes = min(keys.count() * BITS_PER_KEY / 8, max_bytes)
    return max(math.ceil(target_bytes / _BLOCK_BYTES), 1)


def _block(block_count: int) -> Column:
    return F.expr(
        f"int(shiftrightunsigned(hash, {_BIT_INDEX_WIDTH * _WORDS_PER_BLOCK}) % {block_count})"
    ).alias("block")


def _build_blocks(keys: DataFrame, block_count: int) -> DataFrame:
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
    )
    return (
        keys.select(F.xxhash64(keys[0]).alias("hash"))
        .groupBy(_block(block_count))
        .agg(*word_aggs)
    )


def sift(
    df: DataFrame, key: Column, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in the single column of `keys`, and possible matches.

    Suited to wide rows: the filter is probed with a broadcast join, so they are not shuffled or sent to Python workers.
    """
    block_count = _block_count(keys, max_bytes)
    blocks = F.broadcast(materialize(_build_blocks(keys, block_count), "bloom-filter"))
    hashed_df = df.select(row_struct(), F.xxhash64(key).alias("hash")).select(
        "*", _block(block_count)
    )
    probed_df = hashed_df.join(blocks, "block", "left")
    is_match = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
    )
    return probed_df.filter(f"({is_match}) IS NOT TRUE").select(
        "whole.*"
    ), probed_df.filter(is_match).select("whole.*")


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: Broadcast

    @classmethod
    def build(
        cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
    ) -> BlockedBloomFilter:
        """Build and broadcast a filter from the values in the single column of `keys`."""
        block_count = _block_count(keys, max_bytes)
        block_indices, *word_columns = (
            _build_blocks(keys, block_count).toArrow().columns
        )
        blocks = np.zeros((block_count, _WORDS_PER_BLOCK), np.int32)
        blocks[block_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in word_columns]
        )
        return cls(keys.sparkSession.sparkContext.broadcast(blocks.view(np.uint32)))

    def might_contain(self, key: Column | str) -> Column:
        """Check whether `key` may be in the filter. False positives are possible, but false negatives are not."""
        broadcast_blocks = self.blocks

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            hashes = hashes.to_numpy().view(np.uint64)
            blocks = broadcast_blocks.value
            words = blocks[
                (hashes >> (_BIT_INDEX_WIDTH * _WORDS_PER_BLOCK)) % len(blocks)
            ]
            bit_indices = (
                hashes[:, None]
                >> (_BIT_INDEX_WIDTH * np.arange(_WORDS_PER_BLOCK, dtype=np.uint64))
            ) & 31
            return pa.array(((words >> bit_indices) & 1).all(axis=1))

        return probe(F.xxhash64(key))
