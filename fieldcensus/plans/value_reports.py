"""Reports over all values of a table: how fields are filled, and whom they speak of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcensus.functions.classify import personal_data_flag
from fieldcensus.functions.keywords import KeywordRules
from fieldcensus.operators.values import leaf_names, row_values

#: An e-mail address somewhere in a text.
MAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z]"
#: A plus sign and eight digits, with spaces, hyphens and round brackets between them.
PHONE = r"\+(?:[ ()-]*[0-9]){8}"


def fill_profile(df: DataFrame) -> DataFrame:
    """(name, total_rows, filled_rows, distinct_values) of every plain field and map key.

    filled_rows counts rows with a non-null value there, however many; a declared field
    or a map key without any value has 0 in both counts. Values are counted once for
    each task before they are shuffled, so a value that most rows hold costs little.
    """
    values = df.select(row_values(df.schema).alias("v"))
    filled = F.array_distinct(F.transform(F.filter("v", lambda x: x["SAMPLE_DATA"].isNotNull()), lambda x: x["name"]))
    marks = F.transform(filled, lambda n: F.struct(n.alias("name"), F.lit(True).alias("is_row"), F.lit(None).cast("string").alias("value")))
    each = F.transform("v", lambda x: F.struct(x["name"].alias("name"), F.lit(False).alias("is_row"), x["SAMPLE_DATA"].alias("value")))
    counts = values.select(F.inline(F.concat(marks, each))).groupBy("name", "is_row", "value").agg(F.count("*").alias("n"))
    declared = df.sparkSession.createDataFrame([(x,) for x in leaf_names(df.schema)], "name string")
    counts = counts.unionByName(declared, allowMissingColumns=True)
    return counts.groupBy("name").agg(
        F.lit(df.count()).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("is_row"), F.col("n"))), F.lit(0)).alias("filled_rows"),
        F.count("value").alias("distinct_values"),
    )


def hidden_personal_values(df: DataFrame, rules: KeywordRules) -> DataFrame:
    """(name, mail_rows, phone_rows) of fields that look harmless by name but hold addresses or numbers."""
    values = df.select(row_values(df.schema, T.StringType).alias("v"))

    def hits(kind: str, pattern: str) -> Column:
        found = F.filter("v", lambda x: x["SAMPLE_DATA"].rlike(pattern))
        return F.transform(found, lambda x: F.struct(x["name"].alias("name"), F.lit(kind).alias("kind")))

    fields = F.array_distinct(F.concat(hits("mail", MAIL), hits("phone", PHONE)))
    found = values.select(F.inline(fields)).groupBy("name").agg(
        F.count_if(F.col("kind") == "mail").alias("mail_rows"), F.count_if(F.col("kind") == "phone").alias("phone_rows")
    )
    return found.where(personal_data_flag("name", F.lit("StringType"), rules) == "N")


def personal_values(df: DataFrame, person: str, record_id: str, rules: KeywordRules) -> DataFrame:
    """(person, name, value, records): every personal value in the rows of each person.

    records counts the different ``record_id`` that hold the value under that name. Rows
    without a person are left out.
    """
    rows = df.where(F.col(person).isNotNull())
    found = rows.select(F.col(person).alias("person"), F.struct(record_id).alias("record"), F.inline(row_values(df.schema)))
    flagged = found.where("SAMPLE_DATA is not null").where(personal_data_flag("name", "DATA_TYPE", rules) == "Y")
    return flagged.groupBy("person", "name", F.col("SAMPLE_DATA").alias("value")).agg(F.countDistinct("record").alias("records"))


def value_shapes(df: DataFrame, least_share: float = 0.01) -> DataFrame:
    """(name, shape, shape_values, field_values): the formats that values of each text field follow.

    In a shape every digit is 9, a run of upper-case or title-case letters A, and a run of
    other letters a; all else stays, so '12 Elm LANE' has the shape '99 Aa A'. Shapes of
    less than ``least_share`` of a field's non-null values are left out. Each array element
    and map value counts by itself.
    """
    values = df.select(F.inline(row_values(df.schema, T.StringType))).where("SAMPLE_DATA is not null")
    small = F.regexp_replace("SAMPLE_DATA", r"[\p{Ll}\p{Lm}\p{Lo}]+", "a")
    shape = F.regexp_replace(F.regexp_replace(small, r"[\p{Lu}\p{Lt}]+", "A"), r"\p{Nd}", "9")
    counts = values.groupBy("name", shape.alias("shape")).agg(F.count("*").alias("shape_values"))
    # Free text has about as many shapes as values, so a field's total is summed in tasks and joined back.
    totals = counts.groupBy("name").agg(F.sum("shape_values").alias("field_values"))
    share = F.lit(str(least_share)).cast("decimal(9,8)")
    return counts.join(totals, "name").where(F.col("shape_values") >= F.col("field_values") * share).select(
        "name", "shape", "shape_values", "field_values"
    )
