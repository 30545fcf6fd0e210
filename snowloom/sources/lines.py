"""Read files of any size in parallel, as rows of ``file_name``, 1-based ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number every line of a file or folder. LF, CRLF and CR are all treated as line endings.

    Each task numbers the lines within its own blocks; the line counts of the file's preceding blocks
    are then added as an offset.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = materialize(
        lines.groupBy("file_name", "block").agg(
            (last_line_no - F.max("id")).alias("offset")
        )
    )
    return lookup(lines, offsets, ["file_name", "block"]).selectExpr(
        "file_name", "id + offset AS line_no", "line_text"
    )
