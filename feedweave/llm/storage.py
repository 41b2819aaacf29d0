"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame

from feedweave.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage; later passes read the written rows."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks(df: DataFrame) -> int:
    """How many tasks a stage over few but costly rows is dealt to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def create(uri: str):
    """A new binary file at ``uri`` on any store that pyarrow reaches, as an output stream."""
    store, path = _locate(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """The binary file at ``uri``, for reads at any position."""
    store, path = _locate(uri)
    return store.open_input_file(path)
