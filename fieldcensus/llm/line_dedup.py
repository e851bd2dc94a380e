"""Dropping boilerplate lines by how common they are within their own site.

For every host, the pages that hold a line are counted and divided by the host's
pages. Lines above a ratio are navigation, notices and adverts of that site, and go.
Pages with equal text count once, so a text that is copied many times keeps its lines.
On request the same holds for near copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.columns import numbered
from fieldcensus.llm.ngram_join import near_duplicates
from fieldcensus.scratch import stored


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _same_host(a: str = "host", b: str = "of") -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _over_ratio(counts: DataFrame, totals: DataFrame, ratio: float) -> DataFrame:
    """(host, line) of the lines that more than one page and over ``ratio`` of the host's pages hold."""
    common = counts.where("pages > 1").join(totals, _same_host())
    return common.where(F.col("pages") > ratio * F.col("total")).select("host", "line")


def _in_many_groups(common: DataFrame, lines: DataFrame, totals: DataFrame, docs: DataFrame, text_col: str, ratio: float) -> DataFrame:
    """Those of the common lines that stay over the ratio when a group of near copies counts as one page.

    Counting in groups can only lower a count, so only pages that hold a common line are grouped.
    """
    common = stored(common, "common-lines")
    held = lines.join(common.toDF("of", "common"), _same_host() & (F.col("line") == F.col("common"))).select("host", "line", "page")
    held = stored(held.distinct(), "common-lines-by-page")
    texts = docs.select(F.xxhash64(text_col).alias("page"), F.col(f"`{text_col}`").alias("text"))
    groups = near_duplicates(texts.join(held.select("page").distinct(), "page", "left_semi"), id_col="page")
    groups = groups.where("page != component_id").select("page", "component_id").distinct()
    counted = held.join(groups, "page", "left").select("host", "line", F.coalesce("component_id", "page").alias("page")).distinct()
    return _over_ratio(counted.groupBy("host", "line").agg(F.count("*").alias("pages")), totals, ratio)


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, ratio: float, near_copies_once: bool = False) -> DataFrame:
    """(host, lines): for every host that has any, the hashes of its boilerplate lines.

    A page adds each line once, so a host has at most as many of these lines as its
    pages have different lines on average, divided by the ratio.
    """
    lines = F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != "")
    lines = docs.select(
        F.col(f"`{host_col}`").alias("host"),
        F.xxhash64(text_col).alias("page"),
        # One more entry, null, stands for the page itself.
        F.explode(F.concat(F.array_distinct(F.transform(lines, _key)), F.array(F.lit(None).cast("long")))).alias("line"),
    )
    counts = stored(lines.distinct().groupBy("host", "line").agg(F.count("*").alias("pages")), "lines")
    totals = counts.where("line is null").select(F.col("host").alias("of"), F.col("pages").alias("total"))
    common = _over_ratio(counts.where("line is not null"), totals, ratio)
    if near_copies_once:
        common = _in_many_groups(common, lines, totals, docs, text_col, ratio)
    return common.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = 0.05, near_copies_once: bool = False
) -> DataFrame:
    """The documents without the lines that over ``ratio`` of their host's pages hold.

    Lines compare without outer spaces; blank lines stay, and so does every row, if
    need be with an empty text. A line on a single page of a host always stays. Rows
    without host are one host. Null texts stay null. Repeated rows count as one page and
    come out as often as they went in. All columns stay, whatever their names.

    With ``near_copies_once`` a line counts once for each group of near duplicates that
    holds it, and is still compared with the number of the host's different texts. Links
    between pages without any line over the ratio are not looked for.
    """
    lines = boilerplate_lines(docs.where(F.col(f"`{text_col}`").isNotNull()), host_col, text_col, ratio, near_copies_once)
    # Stored, so that Spark knows how small it is and can leave the pages where they are.
    found = stored(lines.select(F.struct("host", "lines").alias("of_host")), "boilerplate")
    docs, renamed, given = numbered(docs)
    host, text, dropped = renamed[host_col], F.col(renamed[text_col]), F.col("of_host.lines")
    joined = docs.join(found, _same_host(host, "of_host.host") & dropped.isNotNull(), "left")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(dropped, _key(x)))
    text = F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(renamed[text_col], text).select(*given)


def page_text(html: Column) -> Column:
    """The visible text of a raw page, one line for each run between tags."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "\n")
    lines = F.transform(F.split(shown, r"<[^>]*+>|\n"), F.trim)
    return F.array_join(F.filter(lines, lambda x: x != ""), "\n")
