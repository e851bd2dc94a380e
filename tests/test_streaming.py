"""Stream-kept inventories equal their batch counterparts, however the input is cut."""

import os

from pyspark.sql import functions as F

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.catalog import table_partials, table_records
from fieldcensus.plans.inventory import LineageTags, inventory_dataframe
from fieldcensus.streaming import field_catalog
from fieldcensus.streaming.field_catalog import StreamingInventory, file_stream
from fieldcensus.streaming.map_keys import MapKeyTracker, map_key_activity

RULES = KeywordRules.of("given,family", "name,num", "contact")
TAGS = LineageTags("RES", "BookingMsg", "booking_messages.parquet", "RESV")


def _split_copy(spark, lake, folder, parts=4):
    """booking_messages written as several files whose names keep file order."""
    bm = spark.read.parquet(os.path.join(lake, "booking_messages.parquet"))
    n = bm.count()
    step = n // parts + 1
    indexed = bm.withColumn("__i", F.col("_metadata.row_index"))
    for p in range(parts):
        piece = indexed.where((F.col("__i") >= p * step) & (F.col("__i") < (p + 1) * step)).orderBy("__i").drop("__i")
        piece.coalesce(1).write.parquet(os.path.join(folder, f"tmp{p}"))
        # Move the single part file up so the folder holds plain files in order.
        part = [f for f in os.listdir(os.path.join(folder, f"tmp{p}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{p}", part), os.path.join(folder, f"part-{p:03d}.parquet"))
    return bm.schema


def test_stream_inventory_equals_table_scope(spark, lake, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_copy(spark, lake, src)
    keeper = StreamingInventory(spark, os.path.join(scratch, "state"), RULES, TAGS)
    keeper.start(file_stream(spark, src, schema, pattern="part-*.parquet", max_files_per_trigger=2)).awaitTermination()
    streamed = sorted(map(tuple, keeper.inventory().collect()))
    batch = inventory_dataframe(spark.read.parquet(src), RULES, TAGS, None, scope="table")
    assert streamed == sorted(map(tuple, batch.collect()))
    whole = inventory_dataframe(
        spark.read.parquet(os.path.join(lake, "booking_messages.parquet")), RULES, TAGS, None, scope="table"
    )
    assert streamed == sorted(map(tuple, whole.collect()))
    # A restart from saved progress finds nothing new and changes nothing.
    keeper.start(file_stream(spark, src, schema, pattern="part-*.parquet", max_files_per_trigger=2)).awaitTermination()
    assert sorted(map(tuple, keeper.inventory().collect())) == streamed


def test_map_key_tracking_equals_batch(spark, lake, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_copy(spark, lake, src, parts=3)
    tracker = MapKeyTracker(spark, os.path.join(scratch, "keys"))
    stream = file_stream(spark, src, schema, pattern="part-*.parquet", max_files_per_trigger=2)
    tracker.start(map_key_activity(stream, "extras", "msg_id", "msgTs")).awaitTermination()
    got = sorted(map(tuple, tracker.result().collect()))
    bm = spark.read.parquet(os.path.join(lake, "booking_messages.parquet"))
    expected = (
        bm.select(F.explode(F.map_keys("extras")).alias("map_key"), "msg_id", "msgTs")
        .groupBy("map_key")
        .agg(F.min("msgTs"), F.max("msgTs"), F.countDistinct("msg_id"))
    )
    assert got == sorted(map(tuple, expected.collect()))
    tracker.start(map_key_activity(file_stream(spark, src, schema, pattern="part-*.parquet", max_files_per_trigger=2), "extras", "msg_id", "msgTs")).awaitTermination()
    assert sorted(map(tuple, tracker.result().collect())) == got


def test_table_scope_ignores_replays(spark):
    rows = [({"a": "1"}, "x"), ({"b": None}, None), ({"a": "1"}, "x")]
    df = spark.createDataFrame(rows, "m map<string,string>, s string").coalesce(1)
    once = sorted(map(tuple, table_records(df.limit(2)).collect()))
    assert sorted(map(tuple, table_records(df).collect())) == once


def test_rows_of_a_batch_are_read_from_their_files_and_not_kept(spark, lake, scratch, monkeypatch):
    levels = []

    def partials(batch, types):
        levels.append(batch.storageLevel)
        return table_partials(batch, types)

    monkeypatch.setattr(field_catalog, "table_partials", partials)
    path = os.path.join(lake, "booking_messages.parquet")
    keeper = StreamingInventory(spark, os.path.join(scratch, "state"), RULES, TAGS)
    keeper.start(file_stream(spark, path, spark.read.parquet(path).schema)).awaitTermination()
    assert [(x.useMemory, x.useDisk) for x in levels] == [(False, False)]
