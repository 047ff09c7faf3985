"""Publish tables to the Spark catalog, with a comment and tags, so that they can be queried by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerlake.functions.text import sql_string_literal, quoted
from tellerlake.sources.location import Location

# Table property that identifies the table's owner.
_OWNER_PROPERTY = "kept_by"


@dataclass(frozen=True)
class TableDescription:
    comment: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)


def qualified(namespace: str, name: str) -> str:
    return f"{quoted(namespace)}.{quoted(name)}"


def create_namespace(namespace: str, location: Location) -> None:
    location.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {sql_string_literal(location.uri)}"
    )


def publish_table(
    table: str, df: DataFrame, description: TableDescription, base_dir: Location
) -> None:
    """Create or replace `table` with the contents of `df`.

    The data is written to a new subfolder of `base_dir` before the table location is updated. Readers of the previous
    version are unaffected, and republishing does not duplicate rows.
    """
    location = base_dir / uuid.uuid4().hex
    df.write.parquet(location.uri)
    declare_table(table, df.schema, description, location, keeper="publishing")


def declare_table(
    table: str,
    schema: StructType,
    description: TableDescription,
    location: Location,
    keeper: str,
) -> None:
    """Register `table` as an external table over the Parquet files at or below `location`, which may be a glob.

    Raises ValueError if the table already exists with a different owner (`keeper`) or was not created by this function.
    """
    spark = location.spark
    columns = [(column.name, column.dataType.simpleString()) for column in schema]
    tags = {
        **description.tags,
        _OWNER_PROPERTY: uuid.uuid5(uuid.NAMESPACE_URL, keeper).hex,
    }
    if spark.catalog.tableExists(table):
        if (
            spark.sql(
                f"SHOW TBLPROPERTIES {table} ({sql_string_literal(_OWNER_PROPERTY)})"
            )
            .first()
            .value
            != tags[_OWNER_PROPERTY]
        ):
            raise ValueError(
                f"the name {table} stands for another table; choose another prefix or drop it"
            )
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {sql_string_literal(location.uri)}"
        )
        spark.catalog.refreshTable(table)
        if spark.table(table).dtypes == columns:
            return
        # The table is external, so this drops only the catalog entry.
        spark.sql(f"DROP TABLE {table}")

    columns_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns
    )
    properties = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in tags.items()
    )
    spark.sql(
        f"CREATE TABLE {table} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true)"
        f" LOCATION {sql_string_literal(location.uri)} COMMENT {sql_string_literal(description.comment or '')} TBLPROPERTIES ({properties})"
    )


def describe_table(spark: SparkSession, table: str) -> TableDescription:
    """Return a table's comment and tags from the catalog."""
    tags = {
        row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    }
    return TableDescription(spark.catalog.getTable(table).description, tags)
