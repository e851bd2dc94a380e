"""Folders for intermediate tables, on storage that every executor shares.

The session names that storage in ``spark.checkpoint.dir``. Where the setting is
missing, the session's warehouse is used, which a cluster shares as well.
Nothing is ever kept in a folder local to one machine, so a job survives the
loss of an executor by reading its intermediate tables again.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings of a write. Shuffle files are dropped as soon as it ends: nothing reads them again,
#: and a long job would otherwise keep those of all its steps on disk. Python workers get rows
#: in short batches, since a batch of long texts is held by both Spark and the worker. Generated
#: methods over 8000 bytes, as for a join that compares sketches, are split up, since the JVM
#: would not compile them and interpret them for every row.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session for checkpoints, else its warehouse."""
    return (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder under the checkpoint root for one run's tables."""
    return posixpath.join(checkpoint_root(spark), "fieldcensus", purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written once as a table in a new shared folder, and read from there."""
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    before = {k: spark.conf.get(k) for k in _WHILE_WRITING}
    for k, v in _WHILE_WRITING.items():
        spark.conf.set(k, v)
    try:
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return spark.read.schema(df.schema).parquet(path)
