"""Parse CSV lines into typed records, using each file's own header to map fields to columns.

Input lines have `line` and `position` columns, plus columns that identify their file. Header metadata is computed
once per file, so each record only needs to look up its fields by index.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.delimited import normalize_header_names, split_fields
from tellerlake.functions.parsing import parse_as
from tellerlake.functions.text import sql_string_literal, quoted

LINEAGE_COLUMNS = ("file_name", "ingest_datetime")
RESCUE_COLUMNS = ("rescued_data", "ragged_line")

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark types."""

_HAS_TEXT = "trim(line) != ''"
_RAGGED_LINE = "if(size(fields) != _width, line, NULL)"
# A candidate field is rescued if it fails to parse as its column's type, or if it is non-empty and not in the schema.
_RESCUED_DATA = """
    CASE WHEN _has_unknown OR array_contains(_is_unreadable, true) THEN
        nullif(to_json(map_from_entries(transform(
            filter(_suspects, it -> coalesce(get(_is_unreadable, it.place), get(fields, it.index) != '')),
            it -> struct(it.name, get(fields, it.index))
        ))), '{}')
    END"""


def get_first_lines(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's first non-blank `line`, its `header_position` and the `record_count` after it."""
    # Including collect_set makes Spark use hash aggregation for min(struct). Without it, Spark sorts all lines.
    record_count = F.expr("count(*) - size(collect_set('header')) AS record_count")
    return (
        lines.filter(_HAS_TEXT)
        .groupBy(*file_key)
        .agg(F.expr("min(struct(position, line)) AS first"), record_count)
        .selectExpr(
            *file_key, "first.position AS header_position", "first.line", "record_count"
        )
    )


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Replace each file's first `line` with `header`, an array of normalized column names."""
    raw_headers = first_lines.withColumn("header", split_fields(F.col("line"))).drop(
        "line"
    )
    return raw_headers.withColumn("header", normalize_header_names(F.col("header")))


def extract_file_headers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's `header`, parsed from its first non-blank line, with `header_position` and `record_count`."""
    return parse_headers(get_first_lines(lines, file_key))


def extract_file_records(
    lines: DataFrame, headers: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Split each non-blank data line into `fields` and join it to its file's row in `headers`."""
    return (
        lines.filter(_HAS_TEXT)
        .join(headers, [*file_key])
        .filter("position != header_position")
        .withColumn("fields", split_fields(F.col("line")))
    )


def bind_records(
    lines: DataFrame,
    headers: DataFrame,
    file_key: Sequence[str],
    schema: Schema,
    keep: Sequence[str],
) -> DataFrame:
    """Map each record's fields to the schema's columns by header name, without data loss.

    Empty and missing fields become null. Fields that are not in the schema or fail to parse go into the JSON object
    `rescued_data`. If a record's field count differs from its header's, the raw line is preserved in `ragged_line`.
    """
    # Name temporary columns by schema position, since headers may contain arbitrary names.
    positions = range(len(schema))
    text_exprs = [
        f"nullif(get(fields, _index_{position}), '') AS _text_{position}"
        for position in positions
    ]
    parsed_cols = {
        f"_value_{position}": parse_as(F.col(f"_text_{position}"), data_type)
        for position, data_type in enumerate(schema.values())
    }
    parse_failure_exprs = [
        f"_text_{position} IS NOT NULL AND _value_{position} IS NULL"
        for position in positions
    ]
    return (
        extract_file_records(lines, _with_layout(headers, schema), file_key)
        .selectExpr("*", *text_exprs)
        .withColumns(parsed_cols)
        .selectExpr("*", f"{_sql_array(parse_failure_exprs)} AS _is_unreadable")
        .selectExpr(*parsed_cols, _RESCUED_DATA, _RAGGED_LINE, *keep)
        .toDF(*schema, *RESCUE_COLUMNS, *keep)
    )


def _with_layout(headers: DataFrame, schema: Schema) -> DataFrame:
    """Add the header metadata needed to parse each file's records.

    `_index_<position>` is a schema column's index in the file, or -1 if missing. `_suspects` lists the file's rescue
    candidates, sorted by name, each with its `index` in the file and its schema position (`place`, -1 if unknown).
    """
    schema_cols = _sql_array(sql_string_literal(name) for name in schema)
    string_cols = _sql_array(
        sql_string_literal(name)
        for name, data_type in schema.items()
        if data_type == "string"
    )
    rescue_candidate = f"struct(name, {_sql_index_of('name', 'header')} AS index, {_sql_index_of('name', schema_cols)} AS place)"
    return headers.selectExpr(
        "*",
        *(
            f"{_sql_index_of(sql_string_literal(name), 'header')} AS _index_{position}"
            for position, name in enumerate(schema)
        ),
        "size(header) AS _width",
        f"size(array_except(header, {schema_cols})) > 0 AS _has_unknown",
        f"transform(sort_array(array_except(header, {string_cols})), name -> {rescue_candidate}) AS _suspects",
    )


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _sql_index_of(item: str, array: str) -> str:
    return f"int(array_position({array}, {item})) - 1"


def rescued_fields() -> Column:
    """Parse a record's `rescued_data` into a map of header name to raw value."""
    return F.from_json("rescued_data", "map<string,string>")


def adoptable_names(columns: Schema) -> Column:
    """Return the names of a record's rescued fields that can be parsed as their type in `columns`."""
    parseable_names = (
        F.when(parse_as(rescued_fields()[name], data_type).isNotNull(), name)
        for name, data_type in columns.items()
    )
    return F.array_compact(F.array(*parseable_names))


def adopt_rescued(records: DataFrame, columns: Schema) -> DataFrame:
    """Move rescued fields into columns that were added to the schema after the records were parsed."""
    backfilled_cols = {
        name: F.coalesce(quoted(name), parse_as(rescued_fields()[name], data_type))
        for name, data_type in columns.items()
    }
    remaining_fields = F.map_filter(
        rescued_fields(),
        lambda name, _: ~F.array_contains(adoptable_names(columns), name),
    )
    return records.withColumns(
        {
            **backfilled_cols,
            "rescued_data": F.nullif(F.to_json(remaining_fields), F.lit("{}")),
        }
    )
