"""Directory operations built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes, or ``(0, 0)`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_dirs(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if missing, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Atomically rename a fully written directory to ``target``, so readers never see partial output."""
    fs, source_path = _get_fs_and_path(spark, finished)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was published by another writer")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not publish {finished} as {target}")


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return when a directory last had an entry added or removed, in epoch milliseconds, or None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


class OwnedDirectories:
    """Tracks the directories a writer created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def publish(self, finished: str, target: str, owned_subpath: str = "") -> None:
        """Publish a directory and track it, or track only ``owned_subpath`` if other writers share the rest."""
        publish(self._spark, finished, target)
        self._made.add(target + owned_subpath)

    def remove(self, folder: str) -> None:
        """Delete ``folder`` if this instance published it; otherwise do nothing."""
        if folder in self._made:
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)
