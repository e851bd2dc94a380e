"""Keyword lists that drive the personal-data flag.

A job configures three comma-separated lists: prefix, suffix and parent
keywords. Before they are used every piece is trimmed of white space and
lower-cased, empty pieces are dropped and repeats collapse, so an upper-case
or padded keyword still matches and an empty entry never matches everything.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_COLUMNS = {
    "prefix": "prefix_keywords",
    "suffix": "suffix_keywords",
    "parent": "parent_keywords",
}

# Leading or trailing Unicode white space.
_PADDING = r"(?U)^\s+|\s+$"


def _clean(raw: str | Iterable[str] | None) -> tuple[str, ...]:
    if raw is None:
        return ()
    pieces = raw.split(",") if isinstance(raw, str) else list(raw)
    out: list[str] = []
    for p in pieces:
        if p is None:
            continue
        k = p.strip().lower()
        if k and k not in out:
            out.append(k)
    return tuple(out)


@dataclass(frozen=True)
class KeywordRules:
    """Cleaned keyword lists for one job."""

    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    parents: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        prefixes: str | Iterable[str] | None = None,
        suffixes: str | Iterable[str] | None = None,
        parents: str | Iterable[str] | None = None,
    ) -> KeywordRules:
        """Build rules from comma strings or lists, cleaning every entry."""
        return cls(_clean(prefixes), _clean(suffixes), _clean(parents))

    @classmethod
    def from_rows(cls, rows: Iterable) -> KeywordRules:
        """Build rules from rows of (list, keyword) as keyword_rows() returns them."""
        lists: dict[str, list[str]] = {"prefix": [], "suffix": [], "parent": []}
        for r in rows:
            kws = lists[r["list"]]
            if r["keyword"] not in kws:
                kws.append(r["keyword"])
        return cls(
            tuple(sorted(lists["prefix"])),
            tuple(sorted(lists["suffix"])),
            tuple(sorted(lists["parent"])),
        )


def keyword_rows(jobs: DataFrame) -> DataFrame:
    """Normalise every job's keyword lists into (job_name, list, keyword) rows.

    Runs as a Spark job over the jobs table: one row per job, list and distinct
    cleaned keyword; null or empty lists give no rows.
    """
    stacked = jobs.select(
        "job_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("list"), F.col(column).alias("raw"))
                    for name, column in LIST_COLUMNS.items()
                ]
            )
        ).alias("l"),
    )
    pieces = stacked.select(
        "job_name",
        F.col("l.list").alias("list"),
        F.explode(F.split(F.col("l.raw"), ",")).alias("piece"),
    )
    cleaned = pieces.select(
        "job_name", "list", F.lower(F.regexp_replace("piece", _PADDING, "")).alias("keyword")
    )
    return cleaned.where(F.col("keyword") != "").distinct()


def _cleaned_list(raw):
    pieces = F.transform(F.split(raw, ","), lambda p: F.lower(F.regexp_replace(p, _PADDING, "")))
    return F.coalesce(F.array_distinct(F.filter(pieces, lambda k: k != "")), F.array().cast("array<string>"))


def rules_for_job(jobs: DataFrame, job_name: str) -> KeywordRules:
    """Cleaned keyword rules of one job, normalised by Spark and read as config.

    The job's row is cleaned in place (no shuffle), so reading rules costs one
    narrow scan of the jobs table.
    """
    lists = jobs.where(F.col("job_name") == job_name).select(
        *[_cleaned_list(F.col(column)).alias(name) for name, column in LIST_COLUMNS.items()]
    )
    rows = [
        {"list": name, "keyword": k}
        for r in lists.collect()
        for name in LIST_COLUMNS
        for k in r[name]
    ]
    return KeywordRules.from_rows(rows)


def rules_by_job(jobs: DataFrame) -> dict[str, KeywordRules]:
    """Cleaned keyword rules for every job of a jobs table (small config)."""
    names = [r["job_name"] for r in jobs.select("job_name").distinct().collect()]
    rows = keyword_rows(jobs).collect()
    grouped: dict[str, list] = {n: [] for n in names}
    for r in rows:
        grouped[r["job_name"]].append(r)
    return {n: KeywordRules.from_rows(rs) for n, rs in grouped.items()}
