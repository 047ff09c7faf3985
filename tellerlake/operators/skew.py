"""Salted lookup joins that mitigate data skew by spreading each hot key's rows across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import join_on

ROWS_PER_SALT = 100_000
# Bounds the broadcast size. Any key beyond this limit has under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, possibly including null, and the number of salts for each.

    These only affect partitioning. The join result is the same regardless of which keys are listed.
    """

    salt_counts: DataFrame | None = None

    @classmethod
    def from_stored_sizes(
        cls, key_counts: DataFrame, rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Like `from_sizes`, but evaluated lazily in each join's query plan, so `key_counts` must be materialized."""
        max_salts = 4 * int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(
            key_counts.toDF("_hot_key", "size")
            .filter(f"size > {rows_per_salt}")
            .orderBy(F.desc("size"), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                "_hot_key",
                f"least(ceil(size / {rows_per_salt}), {max_salts}) AS _salt_count",
            )
        )

    @classmethod
    def from_sizes(
        cls, key_counts: DataFrame, rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Select hot keys from two columns: a unique key and its row count, which may be an upper bound."""
        salt_counts = cls.from_stored_sizes(
            key_counts, rows_per_salt
        ).salt_counts.toArrow()
        return cls(
            key_counts.sparkSession.createDataFrame(salt_counts)
            if salt_counts.num_rows
            else None
        )

    @classmethod
    def count(
        cls, df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Detect hot keys with a single scan of the key column."""
        return cls.from_sizes(df.groupBy(key).count(), rows_per_salt)

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Assign each row one of its key's salts. Hashing the row keeps the salt deterministic across task retries."""
        row_hash = f"xxhash64({', '.join(df.columns)})"
        return self._with_salt(
            df, key, f"if(_salt_count IS NULL, 0L, pmod({row_hash}, _salt_count))"
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt of its key, dropping rows with a null key."""
        return self._with_salt(
            df.dropna(subset=key),
            key,
            "explode(sequence(0L, coalesce(_salt_count, 1L) - 1))",
        )

    def _with_salt(self, df: DataFrame, key: str, salt_expr: str) -> DataFrame:
        if self.salt_counts is None:
            return df.withColumn(SALT_COLUMN, F.lit(0))
        joined = df.join(
            F.broadcast(self.salt_counts), F.expr(f"{key} <=> _hot_key"), "left"
        )
        return joined.selectExpr(*df.columns, f"{salt_expr} AS {SALT_COLUMN}")


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a salted left or inner join of `df` to a dimension on `key` and the null-safe join keys `also_on`."""
    salted_df = hot_keys.scatter(df, key)
    replicated_dimension = hot_keys.replicate(dimension, key)
    return join_on(
        salted_df, replicated_dimension, [key, SALT_COLUMN], also_on, how
    ).drop(SALT_COLUMN)
