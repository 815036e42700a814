"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ManagedFolder:
    """A folder created by this process. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._located = _resolve_path(spark, path)
        if self._system.exists(self._located):
            raise FileExistsError(path)
        self._system.mkdirs(self._located)
        self._spark = spark
        self.path = path

    def move_into(self, target_dir: str) -> None:
        """Move this folder into ``target_dir`` with a single rename."""
        _, parent = _resolve_path(self._spark, target_dir)
        self._system.mkdirs(parent)
        if not self._system.rename(
            self._located, parent.suffix(f"/{self._located.getName()}")
        ):
            raise OSError(f"Could not move {self.path} into {target_dir}.")

    def remove(self) -> None:
        self._system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._located)
