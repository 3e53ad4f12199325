"""Path utilities for Hadoop-compatible file systems and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="layover-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def parse_creation_time(name: str) -> float:
    """Return the creation time of a name from :func:`generate_unique_name`, in epoch seconds."""
    return int(name.partition("-")[0]) / 1e9


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{generate_unique_name()}"


class HadoopPath:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, in the format Spark uses to report file paths."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self, text: str = "") -> None:
        """Create or overwrite a marker file."""
        stream = self._files.create(self._path, True)
        stream.write(text.encode())
        stream.close()

    def create(self, text: str) -> bool:
        """Write a small file if it does not exist, and return whether this call created it."""
        try:
            stream = self._files.create(self._path, False)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        stream.write(text.encode())
        stream.close()
        return True

    def read(self, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or up to ``max_bytes`` from the start of a file of any size."""
        stream = self._files.open(self._path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def move_into(self, target: HadoopPath) -> None:
        """Move this path to ``target``, merging folders without overwriting. Safe to retry after an interruption."""
        if not target.exists():
            self._files.mkdirs(target._path.getParent())
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not move {self.uri} to {target.uri}")
        elif self._files.getFileStatus(self._path).isDirectory():
            for name in self.names():
                (self / name).move_into(target / name)


class ScratchDir(HadoopPath):
    """A new temporary folder under ``parent``. Only these folders, created by the current run, can be deleted."""

    def __init__(self, parent: HadoopPath):
        super().__init__(parent.spark, f"{parent.uri}/{generate_unique_name()}")
        self.make_folder()

    def discard(self) -> None:
        self._files.delete(self._path, True)
