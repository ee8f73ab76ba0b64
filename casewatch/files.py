"""File system utilities built on the Hadoop FileSystem API, which supports any storage Spark can read."""

import os
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Location = str | os.PathLike

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def child(folder: Location, *parts: str) -> str:
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualified_uri(spark: SparkSession, location: Location) -> str:
    """Return the URI with scheme and authority, in the form PyArrow and other non-Hadoop clients expect."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, folder: str) -> int:
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def fingerprint(spark: SparkSession, location: str) -> tuple[str, int, int] | None:
    """Return the path, modification time and size of the first file at a location, to detect rewrites."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    file_iter = fs.listFiles(path, True)
    if not file_iter.hasNext():
        return None
    status = file_iter.next()
    return status.getPath().toString(), status.getModificationTime(), status.getLen()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that, on completion, creates the `_SUCCESS` marker checked by `is_complete`."""
    return df.write.option(SUCCESS_MARKER_OPTION, "true")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return is_file(spark, child(folder, "_SUCCESS"))


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, child(folder, "_SUCCESS"))
    fs.create(path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a target path, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"{source} could not be moved to {target}")


class TempFolderManager:
    """Manages uniquely named temporary folders. Only deletes folders it allocated itself."""

    def __init__(self, spark: SparkSession, parent: Location):
        self._spark = spark
        self._parent = parent
        self._written: set[str] = set()

    def create(self, prefix: str) -> str:
        """Return a unique folder path. The folder is not created until the first write."""
        folder = child(self._parent, f"{prefix}-{uuid.uuid4().hex}")
        self._written.add(folder)
        return folder

    def write(
        self, df: DataFrame, prefix: str, options: Mapping[str, int] | None = None
    ) -> str:
        folder = self.create(prefix)
        writer_with_success_marker(df).options(**options or {}).mode(
            "errorifexists"
        ).parquet(folder)
        return folder

    def remove(self, keep: Iterable[str] = ()) -> None:
        for folder in self._written.difference(keep):
            fs, path = _resolve(self._spark, folder)
            fs.delete(path, True)
            self._written.discard(folder)
