"""Schema inference for CSV records, without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.parsing import is_number, parse_as, read_time, parse_integer

# Candidate types, narrowest first, each mapped to the types that can hold its values. The fallback is string.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
    "boolean": ("boolean",),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_COMPATIBLE_TYPES)}
_COMPATIBLE_TYPE_MASKS = {
    name: sum(_TYPE_BITS[data_type] for data_type in data_types)
    for name, data_types in _COMPATIBLE_TYPES.items()
}


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that `text` can be parsed as."""
    boolean_mask = F.when(
        parse_as(text, "boolean").isNotNull(), _COMPATIBLE_TYPE_MASKS["boolean"]
    )
    fits_int = parse_integer(text).between(-(2**31), 2**31 - 1)
    integer_mask = F.get(
        F.lit([_COMPATIBLE_TYPE_MASKS["bigint"], _COMPATIBLE_TYPE_MASKS["int"]]),
        fits_int.cast("int"),
    )
    date_or_timestamp_mask = F.when(
        F.length(F.trim(text)) == 10, _COMPATIBLE_TYPE_MASKS["date"]
    ).otherwise(_COMPATIBLE_TYPE_MASKS["timestamp"])
    temporal_mask = F.when(
        text.contains("-") & read_time(text).isNotNull(), date_or_timestamp_mask
    )
    any_type_mask = F.coalesce(
        temporal_mask,
        integer_mask,
        F.when(is_number(text), _COMPATIBLE_TYPE_MASKS["double"]),
        boolean_mask,
    )
    # Text that sorts after the digits (e.g. starts with a letter) can skip the numeric and temporal checks.
    return F.coalesce(
        F.when(text >= ":", boolean_mask).otherwise(any_type_mask), F.lit(0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    return F.coalesce(
        *(
            F.when(type_mask.bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        F.lit("string"),
    )


def infer_types(
    records: DataFrame, headers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's position, narrowest compatible type and non-empty value count, per `by` group.

    Columns with no values default to string. Each task pre-aggregates to one type mask per column before the shuffle.
    """
    type_masks = (
        records.select(
            *by, F.inline(F.arrays_zip("header", "fields")).alias("column_name", "text")
        )
        .filter("column_name IS NOT NULL AND text != ''")
        .select(*by, "column_name", _compatible_type_mask(F.col("text")).alias("types"))
    )
    column_positions = headers.select(
        *by, F.posexplode("header").alias("index", "column_name")
    )
    return (
        type_masks.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(*by, "column_name")
        .agg(
            (F.min("index") + 1).alias("column_position"),
            _narrowest_type(F.bit_and("types")).alias("inferred_type"),
            F.count("types").alias("value_count"),
        )
        .select(*by, "column_position", "column_name", "inferred_type", "value_count")
    )
