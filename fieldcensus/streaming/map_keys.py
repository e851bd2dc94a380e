"""Tracking the keys of an open-ended map column over a message stream.

For every key: the earliest and latest event time among messages holding it and
the number of distinct messages holding it. Replayed messages (same message id)
count once: the stream is de-duplicated on (key, message id) in Spark's state
store before the per-key aggregate, so late or replayed rows never inflate the
count and no row is dropped for lateness. The running result is kept in
complete mode and written to a table after each micro-batch; the checkpoint
keeps the state, so a restart resumes without counting anything twice. Each
batch's result goes to a fresh folder, the last one by name being current;
nothing is overwritten or removed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.versions import newest_folder


def map_key_activity(stream: DataFrame, column: str, id_column: str, time_column: str) -> DataFrame:
    """Streaming aggregate: (map_key, first_msg_ts, last_msg_ts, messages)."""
    keyed = stream.select(
        F.explode(F.map_keys(F.col(column))).alias("map_key"),
        F.col(id_column).alias("__id"),
        F.col(time_column).alias("__ts"),
    )
    return (
        keyed.dropDuplicates(["map_key", "__id"])
        .groupBy("map_key")
        .agg(
            F.min("__ts").alias("first_msg_ts"),
            F.max("__ts").alias("last_msg_ts"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


class MapKeyTracker:
    """Runs ``map_key_activity`` and keeps its result as a table under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:010d}-{uuid.uuid4().hex}"
        path = posixpath.join(self.state_dir, "result", tag)
        batch.write.parquet(path)

    def start(self, activity: DataFrame, available_now: bool = True):
        writer = (
            activity.writeStream.outputMode("complete")
            .foreachBatch(self._write)
            .option("checkpointLocation", posixpath.join(self.state_dir, "checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self) -> DataFrame:
        """The latest complete result the stream has produced."""
        folder = posixpath.join(self.state_dir, "result")
        name = newest_folder(self.spark, folder)
        if name is None:
            raise RuntimeError("no micro-batch has been processed yet")
        return self.spark.read.parquet(posixpath.join(folder, name))
