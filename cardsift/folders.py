"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cardsift.errors import TargetError


class ManagedFolders:
    """Tracks the folders written by this run and restricts deletion to them."""

    def __init__(self):
        self._written: set[str] = set()

    def record(self, folders: list[str]) -> None:
        """Track newly written folders."""
        self._written.update(folders)

    def remove(self, spark: SparkSession, folder: str) -> bool:
        """Recursively delete a folder if this run wrote it, and return whether it was deleted."""
        if folder not in self._written:
            return False
        fs, path = _hadoop_path(spark, folder)
        return fs.delete(path, True)

    def remove_all(self, spark: SparkSession) -> None:
        """Delete all tracked folders."""
        for folder in self._written:
            self.remove(spark, folder)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    try:
        fs, path = _hadoop_path(spark, folder)
        if fs.mkdirs(path):
            return fs.makeQualified(path).toString()
    except (Py4JJavaError, PySparkException) as error:
        raise TargetError(f"Cannot write to {folder}") from error
    raise TargetError(f"Cannot write to {folder}")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, excluding hidden ones."""
    fs, path = _hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    names = (status.getPath().getName() for status in statuses if status.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size(spark: SparkSession, folder: str) -> int | None:
    """Return the total size in bytes of all files under a folder, or ``None`` if it does not exist."""
    fs, path = _hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else None


def _hadoop_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
