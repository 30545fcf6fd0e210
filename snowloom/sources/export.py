"""Read and fingerprint the source files of a flat table export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from snowloom.functions.columns import quoted
from snowloom.functions.times import parse_timestamp
from snowloom.plans.layout import Layout
from snowloom.sources.csv import read_flat_csv
from snowloom.sources.files import list_data_files
from snowloom.sources.store import FORMATS


@dataclass(frozen=True)
class Export:
    """The file or directory path and read options for a flat table stored as CSV with headers or as Parquet.

    ``multi_line``, ``escape`` and ``line_end`` are CSV options; see ``read_flat_csv``. Timestamps are parsed
    as ISO 8601 unless ``time_pattern`` is given. Unparseable timestamps become null, or fail the job if
    ``strict_times`` is set.
    """

    path: str
    file_format: str = "csv"
    multi_line: bool = True
    time_pattern: str | None = None
    strict_times: bool = False
    escape: str = '"'
    line_end: str | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {self.file_format!r}"
            )

    def read(
        self, spark: SparkSession, layout: Layout, *extra_columns: str
    ) -> DataFrame:
        """Read the layout's source columns and any ``extra_columns``, and add its parsed timestamp columns."""
        columns = (*layout.delivered_columns, *extra_columns)
        if self.file_format == "csv":
            raw_df = read_flat_csv(
                spark, self.path, columns, self.multi_line, self.escape, self.line_end
            )
        else:
            raw_df = spark.read.parquet(self.path).selectExpr(*map(quoted, columns))
        return raw_df.withColumns(
            {
                spec.column: parse_timestamp(
                    spec.source, self.time_pattern, self.strict_times
                )
                for spec in layout.times
            }
        )

    def version(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes with the file metadata or read options. No files are opened."""
        fingerprint_df = list_data_files(spark, self.path).agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        )
        return f"{self!r} {fingerprint_df.first()[0]}"
