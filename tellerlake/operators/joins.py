"""Joins on nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows in a Bloom filter, each of four 64-bit words. This bounds the broadcast size for any number of keys.
FILTER_SLOTS = 2**18
_FILTER_WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe_keys: Sequence[str],
    how: str,
    extra_condition: str = "true",
) -> DataFrame:
    """Join on equality of `keys`, null-safe equality of `null_safe_keys`, and the SQL predicate `extra_condition`.

    Only the left side's join key columns are kept.
    """
    right_aliases = {name: f"_right_{name}" for name in (*keys, *null_safe_keys)}
    key_conditions = [
        f"{name} {'=' if name in keys else '<=>'} {alias}"
        for name, alias in right_aliases.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, f"({extra_condition})"]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, so null keys match as they do in `groupBy`."""
    return join_on(left, right, [], keys, how)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `lookup_df`, which may contain duplicate keys."""
    return join_null_safe(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(
    df: DataFrame, key: Column, lookup_df: DataFrame, num_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Filter `df` on `key` with a Bloom filter built from the single column of `lookup_df`, without shuffling `df`.

    Use this before an exact join. All matches are kept, but the false positive rate grows with the number of keys.
    """

    def get_slot_and_bits(value: Column) -> tuple[Column, dict[str, Column]]:
        hashed = F.xxhash64(value)
        bits = {
            word: F.shiftright(hashed, 40 + 6 * i).bitwiseAND(63)
            for i, word in enumerate(_FILTER_WORDS)
        }
        return F.pmod(hashed, F.lit(num_slots)), {
            word: bit.cast("int") for word, bit in bits.items()
        }

    slot, bits = get_slot_and_bits(
        F.col("_key").try_cast(df.select(key).schema[0].dataType)
    )
    word_aggs = (
        F.expr(f"bit_or(shiftleft(1L, {word})) AS {word}") for word in _FILTER_WORDS
    )
    bloom_filter = (
        lookup_df.toDF("_key")
        .withColumns(bits)
        .groupBy(slot.alias("_slot"))
        .agg(*word_aggs)
    )

    slot, bits = get_slot_and_bits(key)
    conditions = [
        slot == F.col("_slot"),
        *(F.getbit(word, bit) == 1 for word, bit in bits.items()),
    ]
    return df.join(F.broadcast(bloom_filter), conditions, "left_semi")
