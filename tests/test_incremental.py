"""An inventory kept by file against a plain walk through all rows, and what it opens."""

import os

import pytest

from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.catalog import table_records
from fieldcensus.plans.incremental import incremental_inventory

RULES = KeywordRules.of("guest", "mail", "")
SCHEMA = (
    "at int, guest struct<mail:string,age:int>, tags array<string>, extra map<string,string>, "
    "stays array<struct<room:int,notes:map<string,string>>>, bags array<map<string,bigint>>"
)
# Rows made up for this test.
SPRING = [
    (3, ("c@x.test", None), ["late"], {"only spring": "1", "k": None}, [(7, {"n": "a"}), (None, {"n": "b"})], [{"w": 3}, {"w": 4}]),
    (4, None, [None], {}, [], None),
]
SUMMER = [(1, (None, 5), None, {"k": "first", "empty": None}, None, [None, {"w": None}]), (1, None, [], None, [None], [])]
AUTUMN = [(0, ("a@x.test", 9), ["x", None], {"k": "zero"}, [(None, None)], [{"w": 1, "v": 2}])]


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)
    return folder


def read(spark, *folders):
    return spark.read.schema(SCHEMA).parquet(*folders)


def inventory(df, state):
    rows = incremental_inventory(df, state, RULES, ["at"]).collect()
    found = {(r["name"], r["DATA_TYPE"]): (r["SAMPLE_DATA"], r["PERSONAL_DATA"], r["filled_rows"]) for r in rows}
    assert len(found) == len(rows)
    return found


def filled(rows):
    """Rows that fill each path, walked in plain Python; containers under their path and a star."""
    counts = {}

    def walk(value, path, seen):
        if value is None:
            return
        if isinstance(value, list):
            seen.add(path + "*")
            for x in value:
                walk(x, path, seen) if not isinstance(x, dict) else entries(x, path, seen)
        elif isinstance(value, dict):
            seen.add(path + "*")
            entries(value, path, seen)
        elif hasattr(value, "asDict"):
            if path:
                seen.add(path + "*")
            for k in value.__fields__:
                walk(value[k], f"{path}.{k}", seen)
        else:
            seen.add(path)

    def entries(value, path, seen):
        for k, x in value.items():
            walk(x, f"{path}.{k}", seen)

    for row in rows:
        seen = set()
        walk(row, "", seen)
        for p in seen:
            counts[p] = counts.get(p, 0) + 1
    return counts


def expected(df):
    counts, found = filled(df.collect()), {}
    for r in table_records(df, order_by=["at"]).collect():
        held = r["DATA_TYPE"].startswith(("ArrayType", "StructType", "MapType"))
        found[r["name"], r["DATA_TYPE"]] = (r["SAMPLE_DATA"], counts.get(r["name"] + "*" * held, 0))
    return found


def test_changed_files_give_the_result_of_a_full_scan(spark, scratch):
    spring, summer, autumn = (write(spark, f"{scratch}/{n}", r) for n, r in (("a b%20", SPRING), ("s[1]", SUMMER), ("c", AUTUMN)))
    spring, summer = spring, summer.replace("[", "\\[").replace("]", "\\]")
    state = f"{scratch}/state"
    for folders in ((spring, summer), (summer, autumn), (summer, autumn), (spring, summer, autumn)):
        df = read(spark, *folders)
        got = inventory(df, state)
        assert {k: (v[0], v[2]) for k, v in got.items()} == expected(df)
        assert ((".extra.only spring", "StringType") in got) == (spring in folders)
        assert got[".guest.mail", "StringType"][1] == "Y"


def test_unchanged_files_are_not_opened(spark, scratch):
    kept, new = write(spark, f"{scratch}/kept", SPRING), write(spark, f"{scratch}/new", AUTUMN)
    inventory(read(spark, kept), f"{scratch}/state")
    (name,) = [n for n in os.listdir(kept) if n.endswith(".parquet")]
    file = os.path.join(kept, name)
    before = os.stat(file)
    with open(file, "r+b") as f:  # deliberately unreadable, with size and time as before
        f.write(bytes(before.st_size))
    os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))
    got = inventory(read(spark, kept, new), f"{scratch}/state")
    assert got[".extra.k", "StringType"] == ("zero", "N", 1)
    assert got[".extra.only spring", "StringType"][2] == 1


def test_a_replaced_file_leaves_nothing_behind(spark, scratch):
    folder = write(spark, f"{scratch}/t", SPRING)
    inventory(read(spark, folder), f"{scratch}/state")
    spark.createDataFrame(SUMMER, SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
    got = inventory(read(spark, folder), f"{scratch}/state")
    assert got == inventory(read(spark, folder), f"{scratch}/other state")
    assert (".extra.only spring", "StringType") not in got


def test_tables_without_rows_and_filtered_tables(spark, scratch):
    df = read(spark, write(spark, f"{scratch}/t", []))
    for _ in range(2):
        assert {k: (v[0], v[2]) for k, v in inventory(df, f"{scratch}/state").items()} == expected(df)
    with pytest.raises(ValueError, match="whole"):
        inventory(df.where("at > 0"), f"{scratch}/state")
