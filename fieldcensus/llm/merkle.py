"""Fingerprints that say whether two texts are equal, how alike they are, and where they differ.

A text is cut into paragraphs, and paragraphs are gathered into sections. A paragraph's
hash covers its text, a section's hash its paragraphs, and the root all sections. Cuts
depend on the words around them only, so an edit changes the paragraphs it touches and
the branch above them. The fingerprint is the whole tree as text:
``root;section:paragraph.length,paragraph.length;section:...``.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from fieldcensus.llm.words import slices

#: A paragraph ends at a line's end, after a sentence, or after 200 characters without either.
_PARAGRAPH = re.compile(r"(?:[^\n.!?]{1,200}(?:[.!?]+\s?|\n)?|[.!?\n]{1,200})")
#: A section ends after a paragraph whose hash is divisible by this.
SECTION = 8


def fingerprint(text: str) -> str:
    """The tree of one text."""
    branches, hashes, leaves, under = [], [], [], []
    parts = _PARAGRAPH.findall(text)
    for i, part in enumerate(parts, 1):
        digest = xxh3_128_hexdigest(part.encode("utf-8", "replace"))
        under.append(digest)
        leaves.append(f"{digest[:12]}.{len(part)}")
        if int(digest[-2:], 16) % SECTION == 0 or i == len(parts):
            hashes.append(xxh3_128_hexdigest(",".join(under)))
            branches.append(f"{hashes[-1][:16]}:{','.join(leaves)}")
            leaves, under = [], []
    return ";".join([xxh3_128_hexdigest(",".join(hashes)), *branches])


def _length(paragraphs: Counter) -> int:
    return sum(n * int(p.rpartition(".")[2]) for p, n in paragraphs.items())


def likeness(a: str, b: str) -> float:
    """Share of characters in paragraphs that both texts have: 1 for equal texts, 0 for unrelated ones."""
    if a.split(";", 1)[0] == b.split(";", 1)[0]:
        return 1.0
    one, other = (Counter(p for part in b.split(";")[1:] for p in part[17:].split(",")) for b in (a, b))
    return 2 * _length(one & other) / max(1, _length(one) + _length(other))


def edited_spans(a: str, b: str) -> list[tuple[int, int]]:
    """Where text ``a`` differs from ``b``: (start, end) of its paragraphs that ``b`` lacks.

    Branches that both trees have are passed over whole.
    """
    branches, spans, at = set(b.split(";")[1:]), [], 0
    known = {p for x in branches for p in x[17:].split(",")}
    for branch in a.split(";")[1:]:
        for p in branch[17:].split(","):
            end = at + int(p.rpartition(".")[2])
            if branch not in branches and p not in known:
                if spans and spans[-1][1] == at:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((at, end))
            at = end
    return spans


def fingerprint_documents(docs: DataFrame, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """The rows with their text's fingerprint; null and empty texts have that of no paragraphs."""
    kept = docs.drop(to)
    rows = kept.select(F.struct(*[f"`{c}`" for c in kept.columns]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches):
        for batch in slices(batches):
            trees = pa.array([fingerprint(x or "") for x in batch.column(1).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), trees], ["row", "tree"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, tree string").select("row.*", F.col("tree").alias(to))


def _with_next(docs: DataFrame) -> DataFrame:
    """(part, doc_id, text, ahead): documents in ranges of ids, each range ending with the next one's first document.

    The ranges' first ids, a few for each shuffle partition, are all that the driver sees.
    Quantiles are doubles, which large ids do not fit in, so they only part the ids.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.approxQuantile("doc_id", [i / parts for i in range(parts)], 0.1 / parts) if parts else []
    cuts = np.unique(np.array(found, np.float64))

    def least(batches):
        for batch in batches:
            ids = np.sort(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            part, first = np.unique(np.searchsorted(cuts, ids.astype(np.float64), "right"), return_index=True)
            yield pa.record_batch([pa.array(part), pa.array(ids[first])], ["part", "first"])

    firsts = docs.select("doc_id").mapInArrow(least, "part long, first long").groupBy("part").agg(F.min("first").alias("first"))
    starts = np.sort(np.array([r["first"] for r in firsts.collect()], np.int64))

    def run(batches):
        for batch in slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            part = np.maximum(np.searchsorted(starts, ids, "right") - 1, 0)
            first = np.flatnonzero(np.isin(ids, starts))
            rows = np.concatenate([np.arange(len(ids)), first])
            part = np.concatenate([part, (part[first] - 1) % max(1, len(starts))])
            ahead = np.arange(len(rows)) >= len(ids)
            taken = batch.take(pa.array(rows))
            yield pa.record_batch([pa.array(part), *taken.columns, pa.array(ahead)], ["part", "doc_id", "text", "ahead"])

    ranges = docs.mapInArrow(run, "part long, doc_id long, text string, ahead boolean")
    return ranges.repartition("part").sortWithinPartitions("part", "ahead", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last quarter is replaced by as many characters from the start of the next
    document by id, or all it has; the last document takes the first. ``near_edited`` and
    ``near_next`` are the likeness to the copy and to the next document. Null texts count
    as empty, rows without id are left out, and rows repeated with one id follow each other.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(last, text, tree):
        cut = len(last[1]) // 4
        edited = last[1][: len(last[1]) - cut] + text[:cut]
        edited_tree = fingerprint(edited)
        digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
        return last[0], len(last[1]), digest, last[2], edited_tree, likeness(last[2], edited_tree), likeness(last[2], tree)

    def run(batches):
        part, last = None, None
        for batch in slices(batches):
            rows = []
            for now, doc_id, text, ahead in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tree = fingerprint(text)
                if now == part and last is not None:
                    rows.append(compare(last, text, tree))
                part, last = now, None if ahead else (doc_id, text, tree)
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(docs).mapInArrow(run, schema)
