"""Where jobs keep their intermediate tables.

Jobs that must cut lineage or store a log before reusing it write real tables
into shared storage: the folder the cluster names in ``spark.checkpoint.dir``.
When that is unset, the session's warehouse folder is used.  Each call returns a
fresh sub-folder, so concurrent or repeated runs never collide, and nothing that
was not created by the job is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job-owned tables: the checkpoint dir, else the warehouse."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/feedweave-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Cut lineage and store ``df`` once in shared storage; later passes read the stored rows.

    With a checkpoint folder set, this is a reliable checkpoint of the persisted
    frame (persisting first means the rows are computed once, not once more for the
    checkpoint write); otherwise a Parquet copy in a new folder under the warehouse.
    Recovery after a lost executor starts from the stored files either way.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cached.checkpoint(eager=True)
        finally:
            cached.unpersist()
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
