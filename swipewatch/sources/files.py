"""File operations used by the sinks, for any file system that Spark can write to."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# With the v2 algorithm, a task commit moves its files directly to the output directory.
OUTPUT_COMMITTER_V2 = ("mapreduce.fileoutputcommitter.algorithm.version", "2")

_MAX_CONCURRENT_CALLS = 16


def basename(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def parallel_for_each(operation: Callable[[str], None], paths: Iterable[str]) -> None:
    """Apply a file operation to the paths concurrently, since the calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(operation, paths))


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``. It does not read or write row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def find(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        matches = self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist, creating parent directories."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def merge(self, source: str, target: str) -> None:
        """Move the contents of ``source`` into ``target``, preserving relative paths.

        This is the commit step that Hadoop runs at the end of any append. Directories missing from
        the target are renamed whole, and it is safe to retry after an interruption.
        """
        mapreduce = self._gateway.jvm.org.apache.hadoop.mapreduce
        attempt = mapreduce.task.TaskAttemptContextImpl(
            self._conf, mapreduce.TaskAttemptID()
        )
        attempt.getConfiguration().set(*OUTPUT_COMMITTER_V2)
        committer = mapreduce.lib.output.FileOutputCommitter(
            self._path(target), attempt
        )
        committer.commitTask(attempt, self._path(source))

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file to ``target``, overwriting any previous version."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(self._path(source), self._path(target), options)

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(text.encode())

    def remove_own(self, path: str) -> None:
        """Recursively delete a temporary path. Use only on paths the caller created in this run."""
        self._fs.delete(self._path(path), True)
