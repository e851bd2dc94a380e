"""Periodic runs of words: stretches that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with smallest period q, at least twice as long as q, that no
neighbouring word extends. Six words in a row that occur twice in a text are a
precondition of every run of twelve words or more, so only such stretches are searched.

For each of them two suffix trees are built (Ukkonen), of the words and of their reversal.
The depth at which two leaves part, found in constant time on the tour of the tree, is how
far two places agree in what follows them, or in what goes before. The root of every run is
the longest Lyndon word at some place, in the order of the words or in the opposite one, so
extending each of these roots in both directions finds every run.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.words import mixed, ngrams, slices

#: Runs shorter than this are ordinary language. Not less than twice ``_GRAM``.
LEAST_LENGTH = 12
_GRAM = 6
_END = -1


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree: the children of each node by first symbol, and each node's edge (start, stop).

    The last symbol must occur nowhere else. Node 0 is the root.
    """
    n = len(symbols)
    children: list[dict[int, int]] = [{}]
    start, stop, link = [0], [0], [0]
    node = edge = length = open_suffixes = 0
    for i, symbol in enumerate(symbols):
        open_suffixes += 1
        unlinked = 0
        while open_suffixes:
            if not length:
                edge = i
            child = children[node].get(symbols[edge])
            if child is None:
                children[node][symbols[edge]] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                children.append({})
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = stop[child] - start[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                middle = start[child] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(start)
                children[node][symbols[edge]] = fork
                start += [start[child], i]
                stop += [middle, n]
                link += [0, 0]
                children += [{symbols[middle]: child, symbol: fork + 1}, {}]
                start[child] = middle
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - open_suffixes + 1
    return children, start, stop


class CommonExtension:
    """How many symbols two places of a sequence have in common from there on, in constant time."""

    def __init__(self, symbols: list[int]):
        self.tree = suffix_tree([*symbols, _END])
        self.n = len(symbols)
        self.rank, tour, leaves = self._tour(descending=False)
        # Between two leaves the tour comes no nearer to the root than where their paths part.
        levels = [np.minimum.reduceat(tour, leaves)]
        while 1 << len(levels) <= self.n:
            half = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        self.levels = levels

    def _tour(self, descending: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(rank of each suffix, depths met on the tour, places of the leaves in it)."""
        children, start, stop = self.tree
        depth = [0] * len(start)
        order, tour, leaves, todo = [], [], [], [0]
        while todo:
            node = todo.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            below = children[node]
            if not below:
                leaves.append(len(tour))
                order.append(self.n + 1 - depth[node])
                tour.append(depth[node])
                continue
            last_first = sorted(below, reverse=not descending)
            if last_first[0] == _END:  # The end comes before every symbol, in either order.
                last_first.append(last_first.pop(0))
            for symbol in last_first:
                child = below[symbol]
                depth[child] = depth[node] + stop[child] - start[child]
                todo += (~node, child)
        rank = np.empty(self.n + 1, np.int64)
        rank[order] = np.arange(self.n + 1)
        return rank, np.array(tour, np.int32), np.array(leaves)

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common extension of each pair of different places, from 0 to the sequence's length."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - (1 << k)])
        return found

    def lyndon_ends(self, descending: bool) -> np.ndarray:
        """For each place the end of the longest Lyndon word that starts there: the next smaller suffix."""
        rank = (self._tour(True)[0] if descending else self.rank).tolist()
        ends, open_places = [self.n] * self.n, []
        for i, r in enumerate(rank):
            while open_places and rank[open_places[-1]] > r:
                ends[open_places.pop()] = i
            open_places.append(i)
        return np.array(ends, np.int64)


def _runs_of_stretch(symbols: list[int], least: int) -> np.ndarray:
    n = len(symbols)
    after, before = CommonExtension(symbols), CommonExtension(symbols[::-1])
    first = np.tile(np.arange(n), 2)
    end = np.concatenate([after.lyndon_ends(False), after.lyndon_ends(True)])
    period = end - first
    start = first - before.of(n - first, n - end)
    length = end + after.of(first, end) - start
    found = np.stack([start, length, period], axis=1)
    return np.unique(found[length >= np.maximum(least, 2 * period)], axis=0)


def runs(symbols: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """Every run of a sequence of numbers as (start, length, period), in that order."""
    if least < 2 * _GRAM:
        raise ValueError(f"least must be {2 * _GRAM} or more")
    found = [np.zeros((0, 3), np.int64)]
    if len(symbols) >= least:
        grams = ngrams(mixed(symbols.astype(np.uint64)), _GRAM)
        order = np.argsort(grams, kind="stable")
        equal = grams[order][1:] == grams[order][:-1]
        again = order[np.append(equal, False) | np.append(False, equal)]
        change = np.bincount(again, minlength=len(symbols) + 1) - np.bincount(again + _GRAM, minlength=len(symbols) + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= least:
                found.append(_runs_of_stretch(symbols[a:b].tolist(), least) + [a, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated(n: int, found: np.ndarray) -> np.ndarray:
    """For each of n words whether some run has it after that run's first period."""
    change = np.bincount(found[:, 0] + found[:, 2], minlength=n + 1) - np.bincount(found[:, 0] + found[:, 1], minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def find_runs(docs: DataFrame, least: int = LEAST_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row: its periodic runs, and its words with each run's period once.

    ``runs`` is an array of (start, length, period), counted in words, by start and then
    period; runs may overlap. Words are what ASCII white space separates; upper and lower
    case differ. Null and empty texts and those of white space have no runs and an empty
    ``collapsed``. Rows are independent: repeated rows and null ids come out as they went
    in. Other columns are not read. A task holds the trees of one stretch at a time.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for batch in slices(batches):
            tables, texts = [], []
            for text in batch.column(1).to_pylist():
                words = text.encode("utf-8", "replace").split() if text else []
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                symbols = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                found = runs(symbols, least)
                if len(found):
                    words = [w for w, drop in zip(words, repeated(len(words), found).tolist(), strict=True) if not drop]
                tables.append(found)
                texts.append(b" ".join(words).decode())
            ends = np.cumsum([0, *map(len, tables)], dtype=np.int32)
            columns = np.concatenate(tables).T
            values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run_type))
            found = pa.ListArray.from_arrays(ends, values)
            yield pa.record_batch([batch.column(0), found, pa.array(texts, pa.string())], ["id", "runs", "collapsed"])

    kind = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.mapInArrow(search, f"id {docs.dtypes[0][1]}, {kind}").withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    The longest run is the first of its length, and there the one with the shortest period;
    exponent_milli is how often its period fits in, in thousandths. Without runs it is null.
    """
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
