"""A folder of named tables that uses completion markers to distinguish committed tables from partial writes."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from snowloom.parallel import map_concurrently
from snowloom.sources.csv import csv_writer, read_csv
from snowloom.sources.files import Folder
from snowloom.sources.scratch import scratch_folder

FORMATS = ("parquet", "csv")

_COMPLETION_MARKER = "_FINISHED"
_RUN_MARKER = "_RUN"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = int | date | None


class UnfinishedTableError(LookupError):
    """Raised when a table is missing, partially written, or left over from an earlier run."""


class TableStore:
    """Writes each table to a subfolder of the same name and reads it back with its original schema.

    A table is committed once its completion marker is written after the data. The marker holds the commit
    metadata: format, schema, write ID and run ID. Tables may be written concurrently, with one writer per table.
    A write only overwrites the store's own table of that name, never files created by others.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, root)
        self.file_format = file_format

    @property
    def run(self) -> str | None:
        """The current run ID, or None if no run has been started."""
        return self.folder.first_line(_RUN_MARKER)

    def begin_run(self) -> None:
        """Start a new run, invalidating existing tables so that tables from different runs are never mixed."""
        self.folder.write_line(_RUN_MARKER, uuid4().hex)

    def begin_table(self, name: str) -> None:
        """Claim ownership of a table's folder and mark the table as uncommitted until it has been written."""
        path = self._path(name)
        ownership_marker = f"_{name}.claim"
        if not self.folder.has(ownership_marker):
            if self.folder.has(name):
                raise FileExistsError(
                    f"{path} was not written by this library and won't be replaced"
                )
            self.folder.write_line(ownership_marker, "")
        elif self.folder.has(f"{name}/{_COMPLETION_MARKER}"):
            self._write_receipt(name, "")

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Create or overwrite a table and read it back. ``notes`` are added to its commit metadata."""
        path = self._path(name)
        self.begin_table(name)
        writer = _writer(rows, self.file_format).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(path, mode="overwrite", partitionBy=list(partition_by))
        metadata = {
            **notes,
            "write": uuid4().hex,
            "run": self.run,
            "format": self.file_format,
            "schema": rows.schema.jsonValue(),
        }
        self._write_receipt(name, json.dumps(metadata))
        return self._scan(name, metadata)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and read each one back."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a committed table as new files."""
        _writer(rows, self._required_receipt(name)["format"]).save(
            self._path(name), mode="append"
        )

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        empty_partitions: Iterable[Partition] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the partitions of ``rows`` in a committed table, and truncate ``empty_partitions``."""
        path = self._path(name)
        metadata = self._required_receipt(name)
        writer = _writer(rows, metadata["format"]).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(path, mode="overwrite", partitionBy=column)
        for value in empty_partitions:
            if not isinstance(value, Partition):
                raise TypeError(
                    f"Only numbers and dates can name a partition, not {value!r}"
                )
            partition_path = (
                f"{path}/{column}={_NULL_PARTITION if value is None else value}"
            )
            _writer(rows.drop(column).limit(0), metadata["format"]).save(
                partition_path, mode="overwrite"
            )
        if notes:
            self._write_receipt(name, json.dumps(metadata | notes))

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a committed table. The next write to the table invalidates the result."""
        return self._scan(name, self._required_receipt(name))

    def read_stream(self, name: str) -> DataFrame:
        """Read a committed Parquet table as a stream that emits all rows once, in the first micro-batch."""
        return self.spark.readStream.schema(self.read(name).schema).parquet(
            self._path(name)
        )

    def is_finished(self, name: str) -> bool:
        """Return whether the table was committed in the current run."""
        return self.receipt(name) is not None

    def finished_tables(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return [
            name
            for name in self.folder.names()
            if name.isidentifier() and self.is_finished(name)
        ]

    def receipt(self, name: str) -> dict[str, Any] | None:
        """Return the table's commit metadata, or None if it was not committed in the current run."""
        try:
            metadata = json.loads(
                self.folder.first_line(f"{name}/{_COMPLETION_MARKER}") or ""
            )
        except json.JSONDecodeError:
            return None
        return metadata if metadata["run"] == self.run else None

    def substore(self, name: str) -> TableStore:
        """Return a store with the same file format, rooted at a subfolder."""
        return TableStore(self.spark, self._path(name), self.file_format)

    def working_store(self) -> TableStore:
        """Return the Parquet store for internal merge state, which readers of the tables don't need."""
        return TableStore(self.spark, self._path("working"))

    def _path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(
                f"A table name consists of letters, digits and underscores, unlike {name!r}"
            )
        return self.folder.child(name)

    def _write_receipt(self, name: str, line: str) -> None:
        # Write a temporary file and rename it, so that a crash leaves either the old marker or the new one.
        self.folder.write_line(f"{name}/{_COMPLETION_MARKER}.new", line)
        self.folder.move_in(
            self.folder.child(f"{name}/{_COMPLETION_MARKER}.new"),
            f"{name}/{_COMPLETION_MARKER}",
        )

    def _required_receipt(self, name: str) -> dict[str, Any]:
        metadata = self.receipt(name)
        if metadata is None:
            raise UnfinishedTableError(f"{self._path(name)} is not a finished table")
        return metadata

    def _scan(self, name: str, metadata: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_csv(self.spark, self._path(name), schema)
        return self.spark.read.schema(schema).parquet(self._path(name))


def _writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format == "csv":
        return csv_writer(rows)
    # Spark's default codec compresses IDs poorly, so use zstd unless the session sets a codec explicitly.
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.format("parquet").option("compression", codec)


def output_store(
    spark: SparkSession, output_dir: str | None, file_format: str = "parquet"
) -> TableStore:
    """Return the store for a job's output tables, in ``output_dir`` if given, otherwise in a new scratch folder."""
    return TableStore(spark, output_dir or scratch_folder(spark, "output"), file_format)
