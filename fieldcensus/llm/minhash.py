"""Near-duplicate documents by MinHash: banded minima propose pairs, full sets confirm them.

A set's minima under many universal hash functions agree with those of another set as
often as the two overlap. They are cut into bands; sets that agree in a whole band are
candidates. One bit of every minimum is kept as the set's signature, and pairs whose
signatures differ too often are ruled out. The full sets decide on the others, and
connected components come from alternating large and small stars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.bucket_links import component_ids, links_in_buckets, shingle_sets, sketch, texts_of
from fieldcensus.llm.words import mixed
from fieldcensus.scratch import stored

#: At a similarity of 0.8 one link in twenty million shares no band, at 0.85 one in 10^12.
BANDS, BAND_ROWS = 72, 7
_MINIMA = BANDS * BAND_ROWS
#: Signatures of linked sets may differ in more bits than expected by so many standard deviations.
_SLACK = 6
#: Shingles hashed by all functions at a time.
_AT_ONCE = 2048

_random = np.random.default_rng(12)
_FACTOR = _random.integers(1 << 31, size=(_MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = _random.integers(1 << 32, size=(_MINIMA, 1), dtype=np.uint32)


def minima(elements: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under every hash function (multiply, add, keep 32 bits)."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    parts = [(short[i : i + _AT_ONCE] * _FACTOR + _ADDED).min(axis=1) for i in range(0, len(short), _AT_ONCE)]
    return np.min(parts, axis=0)


def bands(least: np.ndarray) -> np.ndarray:
    """One hash for each band of the minima; equal values in different bands differ."""
    rows, found = least.reshape(BANDS, BAND_ROWS).astype(np.uint64), np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        found = mixed(found) + rows[:, i]
    return mixed(found).view(np.int64)


def signature(least: np.ndarray) -> np.ndarray:
    """One bit of every minimum, in 64-bit words."""
    bits = np.zeros(-(-_MINIMA // 64) * 64, np.uint8)
    bits[:_MINIMA] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.packbits(bits).view(np.int64)


def _agree(a: Column, b: Column, percent: int) -> Column:
    """Whether two signatures are as near as those of linked sets."""
    chance = (1 - percent / 100) / 2
    most = int(_MINIMA * chance + _SLACK * (_MINIMA * chance * (1 - chance)) ** 0.5)
    bits = [F.bit_count(a.signature[i].bitwiseXOR(b.signature[i])) for i in range(-(-_MINIMA // 64))]
    return sum(bits[1:], bits[0]) <= most


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """(id, text_key, n_shingles, set_key, sketch, signature, bands) of every row."""

    def run(batches):
        for batch, sets, keys in shingle_sets(batches, width):
            sizes = np.array([len(x) for x in sets], np.int64)
            least = [minima(x) if len(x) else None for x in sets]
            made = [[sketch(x) for x in sets], *[[None if x is None else f(x) for x in least] for f in (signature, bands)]]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in made]
            yield pa.record_batch([*batch.columns[:2], pa.array(sizes), pa.array(keys, mask=sizes == 0), *lists], names)

    names = ["id", "text_key", "n_shingles", "set_key", "sketch", "signature", "bands"]
    kind = f"id {docs.dtypes[0][1]}, text_key long, n_shingles long, set_key long"
    return docs.mapInArrow(run, f"{kind}, sketch array<long>, signature array<long>, bands array<long>")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row: its group of near duplicates.

    Sets of ``width``-word shingles link when 100 * intersection >= percent * union; a
    text with fewer words is one shingle. component_id is the smallest id that links
    reach, the row's own included. Every link is confirmed on the full sets; ``BANDS``
    says how rarely one is missed, for a ``percent`` of 80 or more. Null and empty texts
    and those of white space have no shingles and link with nothing. Equal texts always
    link. Repeated rows give repeated rows. A row without id has a component only
    through others. Other columns are not read.
    """
    docs = texts_of(docs, id_col, text_col)
    signed = stored(_signed(docs, width), "signed")
    sets = signed.where("n_shingles > 0").groupBy("set_key")
    sets = sets.agg(F.first(F.struct("text_key", F.col("n_shingles").alias("n"), "sketch", "signature", "bands")).alias("of"))
    sets = stored(sets.select("set_key", "of.*"), "different-sets")
    members = sets.select("set_key", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(hubs, "bucket").where("set_key != hub").select("bucket", "hub", "set_key"), "members")
    links = links_in_buckets(members, sets, docs, width, percent, lambda a, b: _agree(a, b, percent))
    return component_ids(signed, links, id_col)
