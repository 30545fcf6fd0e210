"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of executors, cuts the lineage, can be read column by column, and
tells Spark its true size, which decides whether it is broadcast.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from snowloom.sources.files import Folder

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)
# DataFrames returned by ``materialize``, tracked to avoid writing them again.
_materialized: WeakSet[DataFrame] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate data. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="snowloom-")).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path that is cleaned up when the enclosing ``scratch_scope`` (or the application) exits."""
    scope = _active_scope.get()
    if scope:
        return f"{scope}/{purpose}-{uuid4().hex}"
    return Folder(spark, get_scratch_root(spark)).subfolder_until_exit(
        f"snowloom-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created inside the block on exit. Results must be written elsewhere."""
    with Folder(spark, get_scratch_root(spark)).temporary_subfolder(
        "snowloom-scope"
    ) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch space and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size or Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return (
        input_bytes(df) <= threshold
        or df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small or it is already materialized."""
    if (
        input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)
        or df in _materialized
    ):
        return df
    return materialize(df)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and local relations that ``df`` reads."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
