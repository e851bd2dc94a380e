"""Reports over all values of the lake against a plain walk through its rows."""

import datetime
import math
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import types as T

from fieldcensus.plans import lake_jobs

MAIL = re.compile(r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z]")
PHONE = re.compile(r"\+(?:[ ()-]*[0-9]){8}")


def leaves(value, kind, path=""):
    """Every plain value below a value as (path, type, value); schema fields without value come as None."""
    if isinstance(kind, T.StructType):
        for i, f in enumerate(kind):
            yield from leaves(None if value is None else value[i], f.dataType, f"{path}.{f.name}")
    elif isinstance(kind, T.ArrayType):
        for x in value or [None]:
            yield from leaves(x, kind.elementType, path)
    elif isinstance(kind, T.MapType):
        for k, x in (value or {}).items():
            yield from leaves(x, kind.valueType, f"{path}.{k}")
    else:
        yield path, kind, value


def flagged(path, kind, rules):
    """The personal-data rules, read word by word."""
    if not isinstance(kind, (T.StringType, T.IntegerType, T.LongType)):
        return False
    path = path.lower()
    last = path.rfind(".")
    pair = any(k in path for k in rules.prefixes) and any(k in path for k in rules.suffixes)
    return pair or (any(0 <= path.find(k) < last for k in rules.parents) and any(k in path[last:] for k in rules.suffixes))


def table(spark, lake, name):
    df = lake_jobs.read_table(spark, lake, name)
    return df.schema, df.collect()


def comparable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value + 0.0
    return value


def test_fill_profile_counts_every_row(spark, lake):
    expected = {}
    for name in lake_jobs.LAKE_TABLES:
        schema, rows = table(spark, lake, name)
        filled, values = defaultdict(set), defaultdict(set)
        for path, _, _ in leaves(None, schema):
            filled[path], values[path] = set(), set()
        for i, row in enumerate(rows):
            for path, _, value in leaves(row, schema):
                filled[path], values[path]  # a key whose values are all null is listed as well
                if value is not None:
                    filled[path].add(i)
                    values[path].add(comparable(value))
        expected |= {(name, p): (len(rows), len(filled[p]), len(values[p])) for p in filled}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in lake_jobs.lake_fill_profile(spark, lake).collect()}
    assert got == expected


def shape_of(text):
    signs = {"Nd": "9", "Lu": "A", "Lt": "A", "Ll": "a", "Lm": "a", "Lo": "a"}
    shape = []
    for c in text:
        kind = signs.get(unicodedata.category(c))
        # Only letters shrink, and only beside letters: an A never follows another.
        if kind in (None, "9") or not shape or shape[-1] != (kind, True):
            shape.append((kind or c, kind in ("A", "a")))
    return "".join(c for c, _ in shape)


def test_value_shapes_count_every_value(spark, lake):
    assert [shape_of(x) for x in ("12 Elm LANE", "", "ǅé٣-ß")] == ["99 Aa A", "", "Aa9-a"]
    expected = {}
    for name in lake_jobs.LAKE_TABLES:
        schema, rows = table(spark, lake, name)
        shapes = defaultdict(Counter)
        for row in rows:
            for path, _, value in leaves(row, schema):
                if isinstance(value, str):
                    shapes[path][shape_of(value)] += 1
        for path, found in shapes.items():
            total = sum(found.values())
            expected |= {(name, path, s): (n, total) for s, n in found.items() if 100 * n >= total}
    got = [tuple(r) for r in lake_jobs.lake_value_shapes(spark, lake).collect()]
    assert {r[:3]: r[3:] for r in got} == expected and len(got) == len(expected)


def test_hidden_personal_values_are_found_in_every_row(spark, lake):
    rules, expected = lake_jobs.job_rules(spark, lake, lake_jobs.NIGHTLY), {}
    for name in (*lake_jobs.LAKE_TABLES, "documents", "pages", "conversations", "events"):
        schema, rows = table(spark, lake, name)
        hits = defaultdict(lambda: (set(), set()))
        for i, row in enumerate(rows):
            for path, kind, value in leaves(row, schema):
                if isinstance(value, str) and not flagged(path, kind, rules):
                    for found, pattern in zip(hits[path], (MAIL, PHONE), strict=True):
                        if pattern.search(value):
                            found.add(i)
        expected |= {(name, p): (len(m), len(t)) for p, (m, t) in hits.items() if m or t}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in lake_jobs.lake_hidden_personal_values(spark, lake).collect()}
    assert got == expected


def test_export_holds_every_personal_value_of_each_member(spark, lake):
    rules, records = lake_jobs.job_rules(spark, lake, lake_jobs.NIGHTLY), defaultdict(set)
    members = {r["account_id"] for r in table(spark, lake, "loyalty_accounts")[1]}
    for name, person, key in (("loyalty_accounts", "account_id", "account_id"), ("booking_messages", "loyaltyId", "msg_id")):
        schema, rows = table(spark, lake, name)
        for row in rows:
            if row[person] in members:
                for path, kind, value in leaves(row, schema):
                    if value is not None and flagged(path, kind, rules):
                        records[row[person], name, path, str(value)].add(row[key])
    got = {tuple(r)[:4]: r["records"] for r in lake_jobs.member_access_export(spark, lake).collect()}
    assert got == {k: len(v) for k, v in records.items()}


def test_redacted_copy_differs_in_personal_values_only(spark, lake):
    rules = lake_jobs.job_rules(spark, lake, lake_jobs.NIGHTLY)
    schema, rows = table(spark, lake, "booking_messages")
    copy = lake_jobs.redacted_bookings(spark, lake)
    assert copy.dtypes == lake_jobs.read_table(spark, lake, "booking_messages").dtypes

    def shown(row, blank):
        return [(p, None if blank and flagged(p, k, rules) else v) for p, k, v in leaves(row, schema)]

    def order(values):
        return repr([(p, v.isoformat() if isinstance(v, (datetime.date, datetime.datetime)) else v) for p, v in values])

    assert sorted(order(shown(r, False)) for r in copy.collect()) == sorted(order(shown(r, True)) for r in rows)
