"""Incremental CSV ingestion with a persisted schema."""

from __future__ import annotations

import json
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.functions.text import quoted
from tellerlake.operators.inference import infer_types
from tellerlake.operators.records import (
    LINEAGE_COLUMNS,
    RESCUE_COLUMNS,
    Schema,
    parse_headers,
    bind_records,
    extract_file_records,
    get_first_lines,
)
from tellerlake.session import cached
from tellerlake.sources.landing import (
    FILES_PER_BATCH,
    arrival_time_of,
    list_hidden_files,
    read_landing_lines,
    read_landing_stream,
    with_file_names,
    with_positions,
)
from tellerlake.sources.location import Location
from tellerlake.sources.tables import AppendTable
from tellerlake.streaming.backlog import StreamSourceTable
from tellerlake.streaming.flow import Flow

_FILE_KEY = ("file_path", "modified_at", "batch_time")


class IngestFlow(Flow):
    """Appends records from a landing directory to a bronze table, with lineage and rescued data columns.

    The first run persists the schema: either the one provided, or one inferred from all available files, with
    `type_hints` overriding inferred types. Later runs use the stored schema and rescue any data that does not match it.

    `ingest_datetime` is the file's arrival time, or the batch start time if `wall_clock` is set. Both are stable
    across batch retries. The `files` table logs the header and record count of every file read.
    """

    def __init__(
        self,
        location: Location,
        schema: Schema | None = None,
        type_hints: Schema | None = None,
        wall_clock: bool = False,
    ):
        super().__init__(location)
        self.table = StreamSourceTable(location / "data")
        self.files = AppendTable(location / "files")
        self._schemas = location / "schema"
        self._initial_schema = schema
        self._type_hints = type_hints or {}
        self._wall_clock = wall_clock
        self._landing: Location | None = None

    def watch(
        self, landing: Location, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Return this flow's source stream for a landing directory. Warns about hidden files, which Spark skips."""
        if hidden_files := list_hidden_files(landing):
            paths = ", ".join(file.uri for file in hidden_files[:20])
            warnings.warn(
                f"{len(hidden_files)} not loaded until renamed to start without _ or .: {paths}",
                stacklevel=2,
            )
        self._landing = landing
        return read_landing_stream(landing, files_per_batch)

    def stored_schema(self) -> Schema | None:
        latest_version = self._schemas.count_partitions("version")
        return (
            json.loads((self._schemas / f"version={latest_version}").read_text())
            if latest_version
            else None
        )

    def store_schema(self, schema: Schema) -> None:
        """Persist a new schema version for subsequent files. It must start with the columns of the stored schema."""
        columns = {
            **schema,
            **dict.fromkeys(RESCUE_COLUMNS, "string"),
            **dict(zip(LINEAGE_COLUMNS, ("string", "timestamp"))),
        }
        self.table.widen(
            StructType.fromDDL(
                ", ".join(
                    f"{quoted(name)} {data_type}" for name, data_type in columns.items()
                )
            )
        )
        version = self._schemas.count_partitions("version") + 1
        (self._schemas / f"version={version}").write_text(
            json.dumps(dict(schema), indent=2)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("batch_time", F.current_timestamp())

    def apply(self, batch_df: DataFrame, commit: int) -> None:
        lines = with_positions(batch_df)
        ingest_time = (
            F.col("batch_time")
            if self._wall_clock
            else arrival_time_of(F.col("file_path"), F.col("modified_at"))
        )
        headers = parse_headers(
            with_file_names(get_first_lines(lines, _FILE_KEY))
        ).withColumn("ingest_datetime", ingest_time)
        with cached(headers):
            # Materializing the cache gives Spark the actual size of the headers, so it broadcasts them when they fit.
            self.files.append(
                commit,
                headers.select("file_path", *LINEAGE_COLUMNS, "header", "record_count"),
            )
            if not (schema := self.stored_schema()) and (
                schema := self._initial_schema or self._infer_schema()
            ):
                self.store_schema(schema)
            if schema:
                self.table.append(
                    commit,
                    bind_records(
                        lines, headers, _FILE_KEY, schema, keep=LINEAGE_COLUMNS
                    ),
                )

    def _infer_schema(self) -> Schema:
        """Infer the schema in one pass over the whole landing directory, since a batch may contain only some files."""
        if self._landing is None:
            raise ValueError(
                "without a schema, the flow must run on the stream that `watch` returns"
            )
        lines = with_positions(read_landing_lines(self._landing))
        with cached(
            parse_headers(with_file_names(get_first_lines(lines, ["file_path"])))
        ) as headers:
            columns = infer_types(
                extract_file_records(lines, headers, ["file_path"]), headers
            ).collect()
        return {
            name: self._type_hints.get(name, inferred_type)
            for _, name, inferred_type, _ in sorted(columns)
            if name not in (*RESCUE_COLUMNS, *LINEAGE_COLUMNS)
        }
