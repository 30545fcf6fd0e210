"""Load CSV files with varying headers from rows of ``file_name``, ``line_no`` and ``line_text``.

A file's header is the line with the lowest ``line_no``. Each header is parsed once into the positions of
the flat columns and joined to the data lines, so a large file can be processed by multiple tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    col,
    count_if,
    expr,
    get,
    min_by,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from snowloom.functions.columns import prevent_recomputation, name_array
from snowloom.functions.csv_fields import (
    has_unclosed_quote,
    field_value,
    split_raw_fields,
)
from snowloom.functions.times import iso_timestamp
from snowloom.operators.joins import lookup
from snowloom.plans.visits import FLAT_COLUMNS
from snowloom.sources.scratch import materialize, scratch_scope
from snowloom.sources.store import TableStore
from snowloom.sources.tables import with_visit_date

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header against the flat columns, reporting mismatches, acceptance and data line count."""
    return _parse_headers(lines_df).select(
        "file_name",
        "missing_columns",
        "repeated_columns",
        "unknown_fields",
        "accepted",
        "data_lines",
    )


def load_lines(lines_df: DataFrame) -> DataFrame:
    """Leniently parse all data lines of files with a valid header into ``file_name``, ``line_no`` and the flat columns.

    Empty and missing fields become null; extra fields and unknown columns are dropped.
    """
    return _to_flat_rows(
        _parse_data_lines(lines_df).where("accepted"), "file_name", "line_no"
    )


def split_valid_and_malformed(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly parse lines into valid flat rows and malformed lines, whose ``reason`` is the first failed check."""
    reason = (
        when(~col("accepted"), "bad_header")
        .when(
            has_unclosed_quote("fields") | (size("fields") != col("header_width")),
            "malformed",
        )
        .when(_get_column_value("visit_id").isNull(), "no_visit_id")
        .when(
            col("visit_time").isNotNull() & iso_timestamp("visit_time").isNull(),
            "bad_visit_datetime",
        )
    )
    checked_df = (
        _parse_data_lines(lines_df)
        .withColumn(
            "visit_time", prevent_recomputation(_get_column_value("visit_datetime"))
        )
        .withColumn("reason", prevent_recomputation(reason))
    )
    malformed_df = checked_df.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
    return _to_flat_rows(checked_df.where("reason IS NULL")), malformed_df


def write_lenient_load(lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Write the ``load_lines`` result, with ``visit_date``, to ``LoadedVisits`` and return a scan of that table."""
    with scratch_scope(store.spark):
        return store.write("LoadedVisits", with_visit_date(load_lines(lines_df)))


def write_strict_load(lines_df: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Write ``split_valid_and_malformed`` results to ``AcceptedVisits`` and ``Quarantine`` and return scans of both."""
    with scratch_scope(store.spark):
        valid_df, malformed_df = split_valid_and_malformed(lines_df)
        return store.write_all(AcceptedVisits=valid_df, Quarantine=malformed_df)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    files_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        min_by("line_text", "line_no").alias("header"),
        count_if(col("line_text") != "").alias("filled_lines"),
    )
    header = translate(
        regexp_replace("header", _LEADING_BYTE_ORDER_MARK, ""),
        ascii_uppercase,
        ascii_lowercase,
    )
    names = col("names")
    expected = name_array(FLAT_COLUMNS)
    occurrence_counts = transform(
        expected, lambda column: size(names) - size(array_remove(names, column))
    )
    return (
        files_df.withColumn("names", transform(split_raw_fields(header), field_value))
        .withColumn("mentions", occurrence_counts)
        .select(
            "file_name",
            "header_line",
            size(names).alias("header_width"),
            transform(
                expected, lambda column: array_position(names, column).cast("int") - 1
            ).alias("positions"),
            expr("size(filter(mentions, times -> times = 0)) AS missing_columns"),
            expr("size(filter(mentions, times -> times > 1)) AS repeated_columns"),
            size(F.filter(names, lambda name: ~array_contains(expected, name))).alias(
                "unknown_fields"
            ),
            expr("forall(mentions, times -> times = 1) AS accepted"),
            expr("filled_lines - int(header <> '') AS data_lines"),
        )
    )


def _parse_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, with their raw ``fields`` and header metadata."""
    headers_df = materialize(
        _parse_headers(lines_df).select(
            "file_name", "header_line", "header_width", "positions", "accepted"
        )
    )
    return (
        lookup(
            lines_df.where("line_text <> ''"), headers_df, ["file_name"], how="inner"
        )
        .where("line_no > header_line")
        .withColumn("fields", prevent_recomputation(split_raw_fields("line_text")))
    )


def _get_column_value(column: str) -> Column:
    return field_value(get("fields", col("positions")[FLAT_COLUMNS.index(column)]))


def _to_flat_rows(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    values = transform(
        "positions", lambda position: field_value(get("fields", position))
    )
    return parsed_df.withColumn("values", values).selectExpr(
        *passthrough_cols,
        *(
            f"get(values, {index}) AS {column}"
            for index, column in enumerate(FLAT_COLUMNS)
        ),
    )
