"""References between tables against sets of values compared pair by pair."""

from collections import Counter

from pyspark.sql import types as T

from fieldcensus.plans import lake_jobs
from fieldcensus.plans.references import discover_references


def by_pairs(tables):
    columns = {}
    for t, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.IntegerType, T.LongType))]
        rows = df.select(*[f"`{f.name}`" for f in fields]).collect()
        for i, f in enumerate(fields):
            columns[t, f.name] = isinstance(f.dataType, T.StringType), Counter(r[i] for r in rows)
    keys = {k: v for k, (_, v) in columns.items() if v and None not in v and max(v.values()) == 1}
    found = set()
    for column, (text, values) in columns.items():
        values = set(values) - {None}
        for key, held in keys.items():
            missing = len(values - set(held))
            if values and key[0] != column[0] and columns[key][0] == text and 20 * missing <= len(values):
                found.add((*column, *key, len(values), missing, len(held)))
    return found


def test_small_tables(spark):
    long = "x" * 70
    tables = {
        "rooms": spark.createDataFrame([(i, f"r{i}") for i in range(40)] + [(99, long)], "id int, code string"),
        "stays": spark.createDataFrame(
            [(i % 20, f"r{i % 20}", None, str(i % 20), "r1 ") for i in range(60)] + [(500, long, None, None, None)],
            "room bigint, code string, nothing string, digits string, padded string",
        ),
        "empty": spark.createDataFrame([], "id int"),
        "nullable": spark.createDataFrame([(1,), (None,)], "id int"),
        "no.plain": spark.createDataFrame([([1],)], "`a.b` array<int>"),
    }
    got = [tuple(r) for r in discover_references(tables).collect()]
    assert set(got) == by_pairs(tables) and len(got) == len(set(got))
    assert ("stays", "room", "rooms", "id", 21, 1, 41) in got


def test_whole_lake(spark, lake):
    names = (*lake_jobs.LAKE_TABLES, "booking_messages_v1", *lake_jobs.SHARED_TABLES)
    got = [tuple(r) for r in lake_jobs.lake_references(spark, lake).collect()]
    assert set(got) == by_pairs({n: lake_jobs.read_table(spark, lake, n) for n in names})
    assert len(got) == len(set(got)) > 0
