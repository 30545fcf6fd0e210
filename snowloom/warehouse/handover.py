"""Publish tables for reporting tools that expect a single named CSV file per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from snowloom.functions.columns import quoted
from snowloom.operators.frames import union_by_name
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import Dimension, Fact
from snowloom.sources.csv import publish_csv_file, read_csv
from snowloom.sources.files import Folder


def publish_tables(
    tables: Mapping[Dimension | Fact, DataFrame], output_dir: str
) -> None:
    """Write each table to ``<output_dir>/<table>.csv``, sorted by its key."""

    def publish_table(table: Dimension | Fact) -> None:
        publish_csv_file(
            tables[table], output_dir, f"{table.table}.csv", order_by=[table.key]
        )

    map_concurrently(next(iter(tables.values())).sparkSession, publish_table, tables)


def list_published_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the name, header line and record count of each CSV file in ``output_dir``."""
    folder = Folder(spark, output_dir)

    def summarize_file(file_name: str) -> DataFrame:
        header = folder.first_line(file_name)
        schema = ", ".join(f"{quoted(column)} string" for column in header.split(","))
        return read_csv(spark, folder.child(file_name), schema).agg(
            lit(file_name).alias("file_name"),
            lit(header).alias("header"),
            count("*").alias("record_count"),
        )

    return union_by_name(
        summarize_file(file_name)
        for file_name in folder.names()
        if file_name.endswith(".csv")
    )
