"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_PARALLEL_REQUESTS = 16


def parallel_for_each(action: Callable[[str], None], names: Iterable[str]) -> None:
    """Apply a file operation to each name in a thread pool, since object store requests have high latency."""
    with ThreadPoolExecutor(_MAX_PARALLEL_REQUESTS) as pool:
        list(pool.map(action, names))


class Folder:
    """A directory on HDFS, an object store or local disk. ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(raw_path).toString()

    def _resolve(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the directory itself."""
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create(self, name: str = "") -> None:
        """Create a subdirectory if it does not exist. Defaults to the directory itself."""
        self._fs.mkdirs(self._resolve(name))

    def move(self, name: str, target_path: str) -> None:
        """Move an entry into an existing directory on the same file system. Never overwrites the target."""
        target = self._hadoop_path(target_path)
        if self._fs.exists(target):
            raise FileExistsError(target_path)
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"could not move {self.path}/{name} to {target_path}")


class ManagedFolder(Folder):
    """A directory that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry. Defaults to the directory itself."""
        self._fs.delete(self._resolve(name), True)
        self._fs.cancelDeleteOnExit(self._resolve(name))


class TemporaryFolder(ManagedFolder):
    """A managed directory that is deleted on application exit, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._fs.deleteOnExit(self._resolve())
