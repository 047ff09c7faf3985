"""Declarative feed definition and the bronze-to-silver transformations built from it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.dates import date_or_today
from tellerlake.functions.parsing import require_parsed
from tellerlake.functions.text import quoted
from tellerlake.operators.expectations import Rule, enforce_rules, keep_condition
from tellerlake.operators.history import VALIDITY_COLUMNS, version_history
from tellerlake.operators.joins import bloom_prefilter
from tellerlake.operators.records import LINEAGE_COLUMNS, RESCUE_COLUMNS, Schema
from tellerlake.operators.winners import first_per_key, last_per_key

Reducer = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. Row-level transformations support both batch and streaming DataFrames.

    Attributes:
        schema: the bronze columns; the first is the key.
        id_types: the silver data type of each ID column.
        readers: parsers for string columns that hold numbers, dates or timestamps.
        cleaners: normalization functions for the remaining string columns.
        protect: builds the expressions that mask sensitive values before any downstream step.
        required: a SQL predicate; rows that fail it are dropped before the quality rules run.
        derive: builds the derived columns, given the reference date for age calculations.
        rules: the data quality rules whose results are counted; the first drops rows with a null key.
        keep: selects the rows to store in silver for each key, given the rows, key columns and ordering columns.
        strict: whether to fail on an unparseable value instead of setting it to null.
    """

    name: str
    schema: Schema
    id_types: Mapping[str, str]
    readers: Mapping[str, Callable[[Column], Column]]
    cleaners: Mapping[str, Callable[[Column], Column]]
    derive: Callable[[Column], dict[str, Column]]
    rules: Sequence[Rule]
    keep: Reducer
    protect: Callable[[], dict[str, Column]] = dict
    required: str = "true"
    strict: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.schema))

    @property
    def bronze_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_ddl(self) -> str:
        """The bronze table schema, including lineage columns, as a DDL string."""
        columns = {**self.schema, "file_name": "string", "ingest_datetime": "timestamp"}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    @property
    def silver_name(self) -> str:
        return f"clean_{self.name}"

    @property
    def is_append_only(self) -> bool:
        """Whether silver keeps only the first record per key and therefore never updates a row."""
        return self.keep is first_per_key

    @property
    def keeps_history(self) -> bool:
        return self.keep is version_history

    @property
    def validity(self) -> str:
        """The SQL predicate that a standardized row must satisfy to be written to silver."""
        return f"({self.required}) AND {keep_condition(self.rules)}"

    # Cache the Column expressions: every batch reuses them, and each step of building one is a JVM call.

    @cached_property
    def _standard_columns(self) -> dict[str, Column]:
        string_cols = {
            name: F.expr(f"CAST({name} AS STRING)")
            for name in (*self.readers, *self.cleaners)
        }
        typed_cols = {
            name: F.expr(f"try_cast({name} AS {data_type})")
            for name, data_type in self.id_types.items()
        }
        typed_cols |= {
            name: parse(string_cols[name]) for name, parse in self.readers.items()
        }
        if self.strict:
            typed_cols = {
                name: require_parsed(value, F.col(name), name)
                for name, value in typed_cols.items()
            }
        return typed_cols | {
            name: clean(string_cols[name]) for name, clean in self.cleaners.items()
        }

    @cached_property
    def _protected_columns(self) -> dict[str, Column]:
        return self.protect()

    @lru_cache(maxsize=64)
    def _derived_columns(self, as_of: date | None) -> dict[str, Column]:
        return self.derive(date_or_today(as_of))

    def unmasked(self, raw_df: DataFrame) -> DataFrame:
        """Cast and clean every row without masking.

        Extra bronze columns pass through. Rescued data columns are dropped because masking does not cover them.
        """
        return raw_df.drop(*RESCUE_COLUMNS).withColumns(self._standard_columns)

    def keys_of(self, raw_df: DataFrame) -> DataFrame:
        """Select the standardized key column from all rows, including invalid ones."""
        return raw_df.select(self._standard_columns[self.key].alias(self.key))

    def without_key(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows whose key is null after standardization."""
        return raw_df.filter(self._standard_columns[self.key].isNull())

    def standardize(self, raw_df: DataFrame) -> DataFrame:
        """Cast, clean and mask every row."""
        return self.unmasked(raw_df).withColumns(self._protected_columns)

    def accept(self, raw_df: DataFrame) -> DataFrame:
        """Return the standardized rows that satisfy `required`, before the quality rules are applied."""
        df = self.standardize(raw_df)
        # `explode` blocks predicate pushdown, which would inline the parser into the filter and parse values twice.
        for name in self.readers:
            if name in self.required.split():
                df = df.withColumn(name, F.expr(f"explode(array({name}))"))
        return df.filter(self.required)

    def accept_keys(self, raw_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the accepted rows for `keys`. A Bloom filter drops most other rows before parsing or shuffling."""
        return self.accept(
            bloom_prefilter(raw_df, self._standard_columns[self.key], keys)
        ).join(keys, self.key, "left_semi")

    def validate(self, raw_df: DataFrame) -> DataFrame:
        """Enforce the quality rules and return the standardized rows that are eligible for silver."""
        return enforce_rules(self.accept(raw_df), self.rules)

    def classify(self, df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Add the derived columns before the lineage columns. Ages are computed at `as_of` (default: today)."""
        derived_cols = self._derived_columns(as_of)
        metadata_cols = [
            name for name in (*LINEAGE_COLUMNS, *VALIDITY_COLUMNS) if name in df.columns
        ]
        data_cols = [
            quoted(name)
            for name in df.columns
            if name not in (*derived_cols, *metadata_cols)
        ]
        return df.withColumns(derived_cols).selectExpr(
            *data_cols, *derived_cols, *metadata_cols
        )

    def stage(self, raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Return all valid records with the derived columns added."""
        return self.classify(self.validate(raw_df), as_of)

    def delivery_order(self, df: DataFrame) -> list[str]:
        """Return the ordering columns: ingestion time, file name, then the value columns as tiebreakers.

        The ordering is deterministic, so a retried task selects the same rows.
        """
        protected_cols = (
            name for name in self._protected_columns if name in df.columns
        )
        leading_cols = list(
            dict.fromkeys(
                ["ingest_datetime", "file_name", *self.schema, *protected_cols]
            )
        )
        extra_cols = [
            quoted(name)
            for name in df.columns
            if name not in (*leading_cols, *VALIDITY_COLUMNS)
        ]
        return [name for name in leading_cols if name != self.key] + extra_cols

    def latest(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows, keeping the latest record per key."""
        return last_per_key(valid_df, [self.key], self.delivery_order(valid_df))

    def latest_per_load(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows within each load, keeping the latest record per key."""
        return last_per_key(
            valid_df, [self.key, "ingest_datetime"], self.delivery_order(valid_df)
        )

    def reduce(self, valid_df: DataFrame) -> DataFrame:
        """Apply the feed's `keep` strategy to select which valid rows to store in silver."""
        return self.keep(valid_df, [self.key], self.delivery_order(valid_df))
