"""A field inventory kept current over a stream of arriving files.

Each micro-batch is reduced to table-scope partials (one row per field or map
key with its earliest sample and that sample's file-order key); the partials
are merged into the stored state, and the inventory is read from the state.
Merging keeps the earliest sample per field, so it does not matter how the
input is cut into batches, and a batch replayed after a failure yields the
same state again instead of counting anything twice. Progress lives in the
stream's checkpoint, so a restart resumes with the files not yet seen.

State layout under ``state_dir``: every attempt at a batch writes the merged
partials to a fresh ``state/b<batch>-<id>`` folder; the last one by name is the
current state, found by listing. Nothing is ever overwritten or removed, so a
replayed batch simply adds an identical version.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.catalog import finish_partials, merge_partials, table_partials
from fieldcensus.operators.order import ORDER_COL
from fieldcensus.plans.inventory import LineageTags, tag_and_classify
from fieldcensus.versions import literal_path, newest_folder


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """A stream of the Parquet files of a table, each row carrying its file-order key.

    The table is a folder or a single file. Streams take a single file only where a
    pattern names it, so the path's last letter is given as one.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema).format("parquet")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(f"{literal_path(path[:-1])}[{path[-1]}]")
    return stream.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


class StreamingInventory:
    """Maintains a table-scope inventory from a stream that carries ``__scan_order``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rules: KeywordRules,
        tags: LineageTags = LineageTags(),
        types: str = "core",
    ) -> None:
        self.spark = spark
        self.state_dir = state_dir
        self.rules = rules
        self.tags = tags
        self.types = types

    def _latest_before(self, batch_id: int | None) -> str | None:
        """The state after the last batch (before ``batch_id``), found by listing folder names."""
        before = None if batch_id is None else f"b{batch_id:010d}"
        name = newest_folder(self.spark, posixpath.join(self.state_dir, "state"), before)
        return None if name is None else posixpath.join(self.state_dir, "state", name)

    def latest_batch(self) -> int | None:
        path = self._latest_before(None)
        return None if path is None else int(posixpath.basename(path)[1:11])

    def state(self) -> DataFrame | None:
        path = self._latest_before(None)
        return None if path is None else self.spark.read.parquet(path)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Leaves and map keys each read the micro-batch from its files: kept rows are about ten times larger.
        partials = table_partials(batch, self.types)
        previous = self._latest_before(batch_id)
        if previous is not None:
            partials = self.spark.read.parquet(previous).unionByName(partials)
        tag = f"b{batch_id:010d}-{uuid.uuid4().hex}"
        state_path = posixpath.join(self.state_dir, "state", tag)
        merge_partials(partials).write.parquet(state_path)

    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        """Start the stream; progress is kept at ``checkpoint`` (default: under the state)."""
        checkpoint = checkpoint or posixpath.join(self.state_dir, "checkpoint")
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def inventory(self) -> DataFrame:
        """The 11-column inventory of everything the stream has delivered so far."""
        st = self.state()
        if st is None:
            raise RuntimeError("no micro-batch has been processed yet")
        return tag_and_classify(finish_partials(st), self.tags, self.rules)
