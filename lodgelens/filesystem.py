"""File access through the Hadoop FileSystem API, so paths resolve as they do in Spark's readers."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def child(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def list_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match a glob; empty if the directory is missing."""
    if not (statuses := _glob_statuses(spark, directory, pattern)):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def file_sizes(spark: SparkSession, directory: str, pattern: str) -> dict[str, int]:
    """Return the size of each regular file in ``list_paths``, including hidden and empty files."""
    statuses = _glob_statuses(spark, directory, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def is_hidden(location: str) -> bool:
    """Return whether Spark's readers skip a file because of its name."""
    return posixpath.basename(location).startswith(("_", ".")) or location.endswith(
        "._COPYING_"
    )


def read_first_line(spark: SparkSession, location: str) -> str:
    """Read only the first line of a text file, decompressing it if needed."""
    filesystem, path = _resolve(spark, location)
    codec_factory = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(filesystem.getConf()).getCodec(path)
    stream = filesystem.open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = _java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        line = _java_class(spark, "java.io.BufferedReader")(reader).readLine()
        return (line or "").removeprefix("\ufeff")
    finally:
        stream.close()


def has_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether ``list_paths`` would match anything, without fetching the paths."""
    return len(_glob_statuses(spark, directory, pattern)) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a regular file."""
    filesystem, path = _resolve(spark, location)
    return filesystem.isFile(path)


def count_input_splits(rows: DataFrame) -> int:
    """Return a lower bound on the number of splits in the input files of ``rows``."""
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    # Take the length of the Java array to avoid fetching what may be a million file names.
    return max(len(rows._jdf.inputFiles()), input_bytes(rows) // split_bytes)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, from Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def decoded(name: Column) -> Column:
    """Decode a percent-encoded name from the ``_metadata`` column of a file source."""
    decoded_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded_name).otherwise(name)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written part files in ``directory`` so their suffix matches their format."""
    filesystem, _ = _resolve(spark, directory)
    for source in list_paths(spark, directory, f"part-*{old_suffix}"):
        target = source.removesuffix(old_suffix) + new_suffix
        if not filesystem.rename(
            _resolve(spark, source)[1], _resolve(spark, target)[1]
        ):
            raise OSError(f"Can't rename {source} to {target}.")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = child(parent, f"lodgelens-scratch-{uuid.uuid4().hex}")
        self._filesystem, self._made = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._made)
        self._filesystem.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._made, True)
        self._filesystem.cancelDeleteOnExit(self._made)


def _glob_statuses(
    spark: SparkSession, directory: str, pattern: str
) -> Sequence[JavaObject]:
    filesystem, path = _resolve(spark, child(escape_glob(directory), pattern))
    return filesystem.globStatus(path) or []


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return JavaClass(class_name, spark.sparkContext._gateway._gateway_client)
