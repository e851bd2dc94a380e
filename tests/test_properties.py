"""Properties over random nested schemas and random rows."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from fieldcensus.operators.catalog import schema_fields, witness_records

ATOMS = [T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()]
NAMES = st.sampled_from(["a", "b", "c", "dob", "name", "num", "x.y", "Zed"])


def types_(depth):
    atom = st.sampled_from(ATOMS)
    if depth == 0:
        return atom
    inner = types_(depth - 1)
    struct = st.lists(st.tuples(NAMES, inner), min_size=1, max_size=3, unique_by=lambda t: t[0]).map(
        lambda fs: T.StructType([T.StructField(n, t) for n, t in fs])
    )
    return st.one_of(atom, st.builds(T.ArrayType, inner), struct)


SCHEMAS = st.lists(st.tuples(NAMES, types_(2)), min_size=1, max_size=4, unique_by=lambda t: t[0]).map(
    lambda fs: T.StructType([T.StructField("__k", T.LongType())] + [T.StructField(n, t) for n, t in fs])
)


def value(dt, rnd):
    if rnd.random() < 0.3:
        return None
    if isinstance(dt, T.StructType):
        return tuple(value(f.dataType, rnd) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return [value(dt.elementType, rnd) for _ in range(rnd.randint(0, 2))]
    if isinstance(dt, T.StringType):
        return rnd.choice(["", "v", " w ", "ü"])
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return rnd.randint(-5, 5)
    if isinstance(dt, T.DoubleType):
        return rnd.random()
    import datetime

    return datetime.date(2026, 3, rnd.randint(1, 28))


def frame(spark, schema, seed, n=12):
    rnd = random.Random(seed)
    rows = [(i,) + tuple(value(f.dataType, rnd) for f in schema.fields[1:]) for i in range(n)]
    return spark.createDataFrame(rows, schema)


def element_rows(schema):
    """The element rows of string arrays: a StringType row sharing its array's name."""
    declared = schema_fields(schema)
    arrays = {n for n, _, t in declared if t.startswith("ArrayType(StringType,")}
    return {(n, p, t) for n, p, t in declared if t == "StringType" and n in arrays}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(schema=SCHEMAS, seed=st.integers(0, 10_000))
def test_paths_come_from_the_schema_not_the_data(spark, schema, seed):
    declared = set(schema_fields(schema))
    # Element rows of string arrays depend on the data; everything else is listed exactly once.
    required = declared - element_rows(schema)
    for df in (frame(spark, schema, seed), spark.createDataFrame([], schema)):
        got = [(r["name"], r["parent"], r["DATA_TYPE"]) for r in witness_records(df, 100).collect()]
        assert required <= set(got) <= declared
        assert len(got) == len(set(got))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(schema=SCHEMAS, seed=st.integers(0, 10_000))
def test_ordered_results_survive_repartitioning(spark, schema, seed):
    df = frame(spark, schema, seed, n=30)
    base = sorted(map(tuple, witness_records(df, 10, order_by=["__k"]).collect()))
    moved = sorted(map(tuple, witness_records(df.repartition(5), 10, order_by=["__k"]).collect()))
    assert base == moved
