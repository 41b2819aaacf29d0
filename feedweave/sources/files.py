"""Folders on whatever file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that exist for ``pattern``, in which ``*`` stands for any name."""
    files, path = _file_system(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(path) or []]


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Size of everything below ``folder``."""
    files, path = _file_system(spark, folder)
    return files.getContentSummary(path).getLength()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, which must not exist yet."""
    files, path = _file_system(spark, target)
    files.mkdirs(path.getParent())
    if files.exists(path) or not files.rename(_file_system(spark, source)[1], path):
        raise FileExistsError(f"could not move {source} to {target}")
