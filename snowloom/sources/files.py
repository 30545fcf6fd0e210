"""File utilities for any file system Spark is configured to use (HDFS, object store, local)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

MAX_OPEN_FILES = 32


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of each file Spark would read from the given path."""
    return spark.read.format("binaryFile").load(path).drop("content")


def describe_file_heads(
    spark: SparkSession, path: str, max_bytes: int, describe: Callable[[bytes], str]
) -> dict[str, str]:
    """Apply ``describe`` to the first ``max_bytes`` decompressed bytes of each file Spark would read from ``path``.

    Results are keyed by file path. Files are read concurrently because opening them is I/O-bound,
    especially on object stores.
    """
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def describe_file(uri: str) -> tuple[str, str]:
        file_path = path_class(uri_class(uri))
        codec = codec_factory.getCodec(file_path)
        raw_stream = file_path.getFileSystem(hadoop_conf).open(file_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return file_path.toString(), describe(bytes(stream.readNBytes(max_bytes)))

    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        return dict(pool.map(describe_file, spark.read.text(path).inputFiles()))


class Folder:
    """A handle to a directory that may not exist yet. It only deletes subdirectories that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).removesuffix("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the entry names in sorted order."""
        dir_path = self._hadoop_path(self.path)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(dir_path)
        )

    def first_line(self, name: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is missing or empty."""
        file_path = self._entry(name)
        if not self._fs.exists(file_path):
            return None
        with closing(self._fs.open(file_path)) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()

    def write_line(self, name: str, line: str) -> None:
        """Create or overwrite a file with a single line."""
        with closing(self._fs.create(self._entry(name), True)) as stream:
            stream.write(f"{line}\n".encode())

    def move_in(self, source: str, name: str) -> None:
        """Move a file on the same file system into this directory as ``name``, overwriting any existing file."""
        source_path = self._hadoop_path(source)
        target_path = self._entry(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.getUri().getScheme() == "file":
            # The raw file system overwrites atomically and does not move Hadoop's checksum file.
            if not self._fs.getRawFileSystem().rename(source_path, target_path):
                raise OSError(f"Could not rename {source} to {self.child(name)}")
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(source_path, target_path, options)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._make_subfolder(prefix)
        self._fs.deleteOnExit(self._entry(name))
        return self.child(name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        name = self._make_subfolder(prefix)
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def _make_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        return name

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
