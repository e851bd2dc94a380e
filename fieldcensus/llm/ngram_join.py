"""Near-duplicate documents: an exact Jaccard join of word-shingle sets by PartEnum signatures.

Two sets link when their intersection is at least ``percent`` hundredths of their
union. Linked sets are of similar size, and differ in few shingles. So sets are
grouped in bands by size, and each band has a bound k on the shingles in which
linked sets can differ. The domain of shingles is dealt into groups, each of two
parts, so many that several groups of two linked sets hold at most one difference,
and then one of their two parts is equal. A signature is the hash of a set's shingles
in one part of one group: linked sets share one. Sets too small for groups take a
single group of k + 3 parts and enumerate three of them.

Sets that share a signature are only candidates; see ``bucket_links`` for how links are
found among them.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcensus.llm.bucket_links import component_ids, links_in_buckets, shingle_sets, sketch, texts_of
from fieldcensus.llm.words import mixed
from fieldcensus.scratch import stored

#: A band ends at this multiple of its first size, or where links of that size reach, if further.
BAND_RATIO = 1.5
#: Groups beyond those that the differences of linked sets can spoil.
SPARE_GROUPS = 3
_REMEMBERED = 200_000


@cache
def bands(percent: int, until: int = 1 << 40) -> tuple[list[int], list[int]]:
    """First sizes of the bands, and for each the most shingles in which linked sets of it differ."""
    starts, differ, low = [], [], 1
    ratio = max(BAND_RATIO, 100 / percent)
    while low < until:
        high = max(low, int(low * ratio))
        starts.append(low)
        differ.append(2 * high * (100 - percent) // (100 + percent))
        low = high + 1
    return starts, differ


def _enumerate(elements: np.ndarray, band: int, k: int) -> np.ndarray:
    """The signatures of one set in one band."""
    groups, parts, taken = (1, k + 3, 3) if k <= 3 else (k // 2 + 1 + SPARE_GROUPS, 2, 1)
    at = ((elements >> np.uint64(20)) % np.uint64(groups * parts)).astype(np.int64)
    sums = np.zeros(groups * parts, np.uint64)
    np.add.at(sums, at, mixed(elements))
    chosen = np.array(list(combinations(range(parts), taken)))
    values = sums.reshape(groups, parts)[:, chosen].sum(axis=2, dtype=np.uint64).ravel()
    values = mixed(values + mixed(np.arange(values.size, dtype=np.uint64) + np.uint64(band << 40)))
    # Linked sets agree in about half of the groups, so what they have in common is never
    # only parts without shingles, and the signatures of nothing, which many sets share, stay out.
    return values if groups == 1 else values[np.bincount(at, minlength=groups * parts) > 0]


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a sorted shingle set; linked unequal sets share at least one."""
    starts, differ = bands(percent)
    band = int(np.searchsorted(starts, len(elements), "right")) - 1
    found = [_enumerate(elements, band, differ[band])] if differ[band] else []
    if 100 * len(elements) >= percent * starts[band + 1] and differ[band + 1]:
        found.append(_enumerate(elements, band + 1, differ[band + 1]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _digests(docs: DataFrame, width: int) -> DataFrame:
    """(id, text_key, n_shingles, set_key, sketch) of every row."""

    def run(batches):
        for batch, sets, keys in shingle_sets(batches, width):
            sizes = np.array([len(x) for x in sets], np.int64)
            sketches = pa.array([sketch(x) for x in sets], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns[:2], pa.array(sizes), pa.array(keys, mask=sizes == 0), sketches], names)

    names = ["id", "text_key", "n_shingles", "set_key", "sketch"]
    kind = f"id {docs.dtypes[0][1]}, text_key long, n_shingles long, set_key long, sketch array<long>"
    return docs.mapInArrow(run, kind)


def _signature_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(signature, set_key) of every text; copies that a task meets again soon are left out."""

    def run(batches):
        seen: set[int] = set()
        for _, sets, keys in shingle_sets(batches, width):
            new = {k: x for k, x in zip(keys.tolist(), sets, strict=True) if len(x) and k not in seen}
            if len(seen) >= _REMEMBERED:
                seen.clear()
            seen.update(new)
            found = [signatures(x, percent).view(np.int64) for x in new.values()]
            if found:
                owners, found = np.repeat(list(new), [len(x) for x in found]), np.concatenate(found)
                for i in range(0, len(found), 100_000):
                    yield pa.record_batch([found[i : i + 100_000], owners[i : i + 100_000]], ["signature", "set_key"])

    return docs.select("text").mapInArrow(run, "signature long, set_key long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row: its group of near duplicates.

    Sets of ``width``-word shingles link when 100 * intersection >= percent * union;
    a text with fewer words is one shingle. component_id is the smallest id that links
    reach, the row's own included. Null and empty texts and those of white space have
    no shingles and link with nothing. Equal texts always link. Repeated rows give
    repeated rows. A row without id has a component only through others. Other columns
    are not read. ``percent`` is from 51 to 100.
    """
    docs = texts_of(docs, id_col, text_col)
    digests = stored(_digests(docs, width), "digests")
    sets = digests.where("n_shingles > 0").groupBy("set_key")
    sets = sets.agg(F.first(F.struct("text_key", F.col("n_shingles").alias("n"), "sketch")).alias("of"))
    in_order = Window.partitionBy("signature").orderBy("set_key")
    members = (
        _signature_rows(docs, width, percent)
        .select("signature", "set_key", F.first("set_key").over(in_order).alias("hub"), F.lag("set_key").over(in_order).alias("last"))
        .where("set_key != last")
        .select(F.col("signature").alias("bucket"), "hub", "set_key")
    )
    links = links_in_buckets(stored(members, "members"), sets.select("set_key", "of.*"), docs, width, percent)
    return component_ids(digests, links, id_col)
