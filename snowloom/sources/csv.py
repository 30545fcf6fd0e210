"""CSV readers and writers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from snowloom.functions.columns import quoted
from snowloom.sources.files import Folder, describe_file_heads

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable (Spark reads each file in one task), so cap the size of output files.
ROWS_PER_FILE = 500_000
MAX_HEADER_BYTES = 1 << 16


def read_flat_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multi_line: bool = True,
    escape: str = '"',
    line_end: str | None = None,
) -> DataFrame:
    """Read the given columns from a source CSV file or directory as strings. Empty fields become null.

    Columns are matched by header name, ignoring order and case. Schema inference is disabled, since an ID
    such as ``00417e21`` would be parsed as a number. A missing or duplicate required column raises
    ``ValueError``, and a file whose header differs from the others fails the read. Inside quoted fields,
    ``escape`` only escapes a quote or itself; everything else is preserved.

    Parsing depends only on these options, never on file size. With ``multi_line``, values may contain
    line breaks and each file is read in one task. Its line ending is detected from the header; pass
    ``line_end`` to skip this per-file check. Without ``multi_line``, files of any size are splittable.
    """
    options = _DIALECT | {
        "escape": escape,
        "charToEscapeQuoteEscaping": escape,
        "enforceSchema": False,
    }
    if not multi_line:
        return _select_by_header(spark.read.options(**options).csv(path), columns, path)
    # Set lineSep explicitly: Spark's auto-detection would also normalize line endings inside values to LF.
    files_by_line_sep = (
        {line_end: [path]} if line_end else _group_files_by_line_ending(spark, path)
    )
    raw_dfs = (
        spark.read.options(**options, multiLine=True, lineSep=line_sep).csv(files)
        for line_sep, files in files_by_line_sep.items()
    )
    return reduce(
        DataFrame.union,
        (_select_by_header(raw_df, columns, path) for raw_df in raw_dfs),
    )


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    files_by_line_sep = defaultdict(list)
    for file_path, line_sep in describe_file_heads(
        spark, path, MAX_HEADER_BYTES, _detect_line_ending
    ).items():
        files_by_line_sep[line_sep].append(file_path)
    return (
        files_by_line_sep
        if len(files_by_line_sep) > 1
        else {next(iter(files_by_line_sep), "\n"): [path]}
    )


def _detect_line_ending(start: bytes) -> str:
    match = re.search(rb"\r\n?|\n", start)
    return match[0].decode() if match else "\n"


def _select_by_header(
    raw_df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    if not raw_df.columns:
        return raw_df.sparkSession.range(0).selectExpr(
            *(f"string(NULL) AS {quoted(name)}" for name in columns)
        )
    # Spark appends the column index to duplicate header names, so duplicates are also detected as missing.
    header_counts = Counter(name.lower() for name in raw_df.columns)
    invalid_columns = [name for name in columns if header_counts[name.lower()] != 1]
    if invalid_columns:
        raise ValueError(
            f"The header of {path} must name these columns exactly once: {', '.join(invalid_columns)}"
        )
    source_names = {name.lower(): name for name in raw_df.columns}
    return raw_df.selectExpr(
        *(f"{quoted(source_names[name.lower()])} AS {quoted(name)}" for name in columns)
    )


def csv_writer(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrameWriter:
    """Return a CSV writer that includes headers and writes nulls as empty fields and empty strings as ``""``."""
    return df.write.format("csv").options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=rows_per_file
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``csv_writer``, round-tripping every value losslessly."""
    # Spark reads unquoted empty fields as ``nullValue``, then converts every string equal to it to null.
    # A random sentinel preserves "", \N and NULL as literal strings.
    options = {
        **_DIALECT,
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def publish_csv_file(
    df: DataFrame, output_dir: str, file_name: str, order_by: Sequence[str]
) -> None:
    """Write a DataFrame to a single sorted CSV file named ``file_name``, replacing any existing file.

    Rows are computed in parallel but written by one task, so write tables as large as the fact table to
    a directory instead. The replacement is atomic: readers never see a partial file.
    """
    target_folder = Folder(df.sparkSession, output_dir)
    with target_folder.temporary_subfolder("_publishing") as staging_dir:
        staging_folder = Folder(df.sparkSession, f"{staging_dir}/rows")
        csv_writer(
            df.repartition(1).sortWithinPartitions(*order_by), rows_per_file=0
        ).save(staging_folder.path)
        (part_file,) = (
            name for name in staging_folder.names() if name.startswith("part-")
        )
        target_folder.move_in(staging_folder.child(part_file), file_name)
