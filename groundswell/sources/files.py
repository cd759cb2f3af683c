"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from groundswell.session import new_work_dir


class HadoopFileSystem:
    """A wrapper around the Hadoop file system containing ``root``. File names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_mounted(self) -> bool:
        """Whether this is the local file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create_root(self) -> None:
        self._system.mkdirs(self._hadoop_path(self.root))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename the fully written ``temp_name`` to ``name``, which must not already exist."""
        if self.exists(name):
            raise FileExistsError(
                f"another writer has already created {self.path(name)}"
            )
        if not self._system.rename(self._resolve(temp_name), self._resolve(name)):
            raise OSError(
                f"could not rename {self.path(temp_name)} to {self.path(name)}"
            )

    def stamp_in_order(self, names: Iterable[str]) -> None:
        """Set strictly increasing modification times, which determine the order in which a stream reads the files."""
        mtime_ms = 0
        for name in names:
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._system.setTimes(self._resolve(name), mtime_ms, -1)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[str]:
        """Create a temporary directory under the shared checkpoint directory and delete it on exit."""
        fs = cls(spark, new_work_dir(spark, "temporary"))
        fs.create_root()
        try:
            yield fs.root
        finally:
            fs._system.delete(fs._hadoop_path(fs.root), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
