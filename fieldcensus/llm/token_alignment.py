"""How the tokens of two tokenizers correspond: aligned by bytes, with corpus-wide counts of pairs.

Both tokenizers cut the same bytes. Where both cut, a group of tokens ends; tokens of
the two whose bytes overlap are linked. Each text is cut once, and its ids are stored. A first
pass over them finds which pairs of ids are linked in each document. The different pairs get
numbers from a minimal perfect hash, so the documents that hold each are counted in dense
vectors, which tasks add up in a tree. A second pass aligns the ids again and looks the counts up.

The hash with its keys and counts is sent to every task. Its size is bounded: beyond
``PAIRS_AT_ONCE`` different pairs, the ids of the first tokenizer are dealt into slices,
and each slice takes a pass of its own.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.bpe import WORD, BytePairCodec
from fieldcensus.llm.perfect_hash import PerfectHash
from fieldcensus.llm.words import slices
from fieldcensus.scratch import stored

#: Pairs whose counts tasks hold at a time, about 20 bytes each.
PAIRS_AT_ONCE = 8_000_000
#: Numbers of a dense vector that travel as one row, and vectors that one task adds up at a time.
CHUNK, ADDED_AT_ONCE = 1 << 16, 32
#: Pairs that a task gathers before it passes their counts on.
_GATHERED = 2_000_000
#: Texts aligned at a time. Their links take some hundred bytes a token.
_ALIGNED_AT_ONCE = 100
#: White space of this length is more than the fast encoder's pattern search can take.
_LONG_SPACE = re.compile(r"\s{50000}")


class TokenizerPair:
    """A byte-level BPE vocabulary (A, JSON) and a piece model (B) that cut one text."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.byte_spec, self.piece_model = byte_spec, piece_model

    def __reduce__(self):
        return TokenizerPair, (self.byte_spec, self.piece_model)

    @cached_property
    def _a(self):
        import tiktoken

        strings = BytePairCodec(self.byte_spec).tables[3]
        ranks = {s: i for i, s in strings.items()}
        return tiktoken.Encoding("a", pat_str=WORD, mergeable_ranks=ranks, special_tokens={}), strings

    @cached_property
    def _a_for_long_space(self):
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.byte_spec)
        slow.encode_special_tokens = True
        return slow

    @cached_property
    def _b(self):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.piece_model)
        pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token of A and of B."""
        strings, pieces = self._a[1], self._b[1]
        a = np.zeros(max(strings) + 1, np.int64)
        a[list(strings)] = [len(s) for s in strings.values()]
        return a, np.array([len(p) for p in pieces])

    def cut(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and of B for a text behind a space; none if B does not give the text's own bytes."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        model, pieces = self._b
        b, spaced = model.encode(text), f" {text}"
        if b"".join(map(pieces.__getitem__, b)) != spaced.encode():
            return none, none
        if len(text) > 50_000 and _LONG_SPACE.search(text):
            a = np.array(self._a_for_long_space.encode(spaced, add_special_tokens=False).ids)
        else:
            a = self._a[0].encode_to_numpy(spaced, disallowed_special=())
        return a.astype(np.int64), np.array(b, np.int64)


def written_ids(ids_a: int, ids_b: int) -> list[str]:
    """Texts for writing groups: ids of A, then of B, first inside their part of a group and then at its end."""
    return [f"{i}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for i in range(ids)]


class Aligned:
    """A batch of texts, given as their ids of A and of B, and linked; arrays run over all texts in order.

    ``sizes`` are the bytes of every token of A and of B; the tokenizers themselves are not needed.
    """

    def __init__(self, sizes: tuple[np.ndarray, np.ndarray], a: pa.ListArray, b: pa.ListArray):
        self.n_a, self.n_b = (np.diff(x.offsets.to_numpy()).astype(np.int64) for x in (a, b))
        self.a, self.b = (x.flatten().to_numpy().astype(np.int64) for x in (a, b))
        size_a, size_b = sizes
        # Bytes are counted through the whole batch, and both tokenizers end at the end of each text.
        self.ends_a, self.ends_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        ends = np.sort(np.concatenate([self.ends_a, self.ends_b]), kind="stable")  # merges two sorted runs
        ends = ends[np.diff(ends, prepend=-1) > 0]
        at_a, at_b = np.searchsorted(self.ends_a, ends), np.searchsorted(self.ends_b, ends)
        self.span, self.pair = len(size_a) * len(size_b), self.a[at_a] * len(size_b) + self.b[at_b]
        self.doc = np.repeat(np.arange(len(a)), self.n_a)[at_a]
        shared = (self.ends_a[at_a] == ends) & (self.ends_b[at_b] == ends)
        self.groups = self.per_text(shared)
        self.group_ends = ends[shared]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each text."""
        edges = np.searchsorted(self.doc, np.arange(len(self.n_a) + 1))
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[edges])

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs, and how many texts hold each."""
        once = np.unique(self.doc * self.span + self.pair)
        return np.unique(once % self.span, return_counts=True)

    def written(self, labels: list[str], ids_a: int, ids_b: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        of_a, of_b = np.searchsorted(self.group_ends, self.ends_a), np.searchsorted(self.group_ends, self.ends_b)
        last_a, last_b = np.diff(of_a, append=-1) != 0, np.diff(of_b, append=-1) != 0
        codes = np.concatenate([self.a + ids_a * last_a, 2 * ids_a + self.b + ids_b * last_b])
        codes = codes[np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")].tolist()
        ends = np.cumsum([0, *(self.n_a + self.n_b)]).tolist()
        return ["".join(map(labels.__getitem__, codes[i:j]))[:-1] for i, j in zip(ends, ends[1:])]


class PairCounts:
    """In how many documents each pair occurs, and whether that is the most for its id of A."""

    def __init__(self, pairs: np.ndarray, size_b: int):
        self.hash = PerfectHash(pairs)
        self.pairs = np.empty(len(pairs), np.int64)
        self.pairs[self.hash.numbers(pairs)] = pairs
        self.size_b, self.counts, self.best = size_b, np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)

    def numbers(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of each pair, whether the pair is known)."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        numbers = self.hash.numbers(pairs)
        return numbers, self.pairs[numbers] == pairs

    def fill(self, counts: np.ndarray) -> None:
        self.counts[:] = counts
        a = self.pairs // self.size_b
        most = np.zeros(int(a.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, a, self.counts)
        self.best = self.counts == most[a]


def load_tokenizers(byte_path: str | None = None, piece_path: str | None = None) -> TokenizerPair:
    """The two tokenizers of these files; by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    with open(piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return TokenizerPair(spec, f.read())


def cut_documents(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(id, a, b) for a frame (id, text): the ids of both tokenizers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def lists(ids):
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids).astype(np.int32))

    def run(batches):
        for batch in slices(batches):
            cuts = [shared.value.cut(x) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), *map(lists, zip(*cuts, strict=True))], ["id", "a", "b"])

    return docs.mapInArrow(run, f"id {docs.dtypes[0][1]}, a array<int>, b array<int>")


def linked_pairs(cuts: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """(pair, documents) for a frame (a, b) of ids: counts by part of the table, to be added up. pair is a * size of B + b."""
    sizes = cuts.sparkSession.sparkContext.broadcast(tokenizers.sizes)

    def added(parts):
        pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches):
        parts, size = [], 0
        for batch in slices(batches, _ALIGNED_AT_ONCE):
            parts.append(Aligned(sizes.value, *batch.columns).documents())
            size += len(parts[-1][0])
            if size > _GATHERED:
                parts = [added(parts)]
                size = len(parts[0][0])
                if size > _GATHERED // 2:
                    yield pa.record_batch(list(parts[0]), ["pair", "documents"])
                    parts, size = [], 0
        if parts:
            yield pa.record_batch(list(added(parts)), ["pair", "documents"])

    return cuts.mapInArrow(run, "pair long, documents long")


def _summed(found: DataFrame, known, size: int) -> np.ndarray:
    """The counts of a slice by number: each task fills a dense vector, and vectors are added up in a tree."""

    def fill(batches):
        vector = np.zeros(size, np.int64)
        for batch in batches:
            numbers, there = known.value.numbers(batch.column(0).to_numpy())
            np.add.at(vector, numbers[there], batch.column(1).to_numpy()[there])
        for i in range(0, size, CHUNK):
            if vector[i : i + CHUNK].any():
                yield pa.record_batch([pa.array([i]), pa.array([vector[i : i + CHUNK]])], ["place", "vector"])

    def add(table):
        total = np.sum([x.values.to_numpy() for x in table.column("vector")], axis=0)
        return pa.table([table.column("place")[:1], table.column("part")[:1], pa.array([total])], ["place", "part", "vector"])

    parts = found.rdd.getNumPartitions()
    vectors = found.mapInArrow(fill, "place long, vector array<long>").withColumn("part", F.spark_partition_id())
    while parts > 1:
        grouped = vectors.withColumn("part", F.expr(f"cast(part div {ADDED_AT_ONCE} as int)")).groupBy("place", "part")
        vectors, parts = grouped.applyInArrow(add, "place long, part int, vector array<long>"), -(-parts // ADDED_AT_ONCE)
    counts = np.zeros(size, np.int64)
    for row in vectors.toArrow().to_pylist():
        counts[row["place"] : row["place"] + CHUNK] += row["vector"]
    return counts


def align_documents(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row.

    A link's count is the number of rows of the whole frame that have its pair of ids
    linked; count_sum adds these up over the row's links, and n_best says how many links
    have the highest count of their id of A, ties included. ``groups`` lists the ids of A
    and B between common cuts, as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those
    that B does not give back byte by byte, have zeros and empty groups. Repeated rows count each
    time. Null ids are kept, and other columns are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    context, (ids_a, ids_b) = docs.sparkSession.sparkContext, map(len, tokenizers.sizes)
    cut = stored(cut_documents(docs, tokenizers), "token-ids")
    found = stored(linked_pairs(cut.select("a", "b"), tokenizers), "token-pairs")
    pairs = stored(found.select("pair").distinct(), "different-pairs")
    cuts = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    in_slice = F.pmod(F.xxhash64(F.expr(f"pair div {ids_b}")), F.lit(cuts))
    sizes = context.broadcast(tokenizers.sizes)
    counted = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = cut.select("id", "a", "b", *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])

    def look_up(counts, last: bool):
        def run(batches):
            labels = written_ids(ids_a, ids_b) if last else []
            for batch in slices(batches, _ALIGNED_AT_ONCE):
                cuts, known = batch.columns[1:3], counts.value
                aligned = Aligned(sizes.value, *cuts)
                numbers, there = known.numbers(aligned.pair)
                numbers = numbers[there]
                of_link = np.zeros((2, len(there)), np.int64)
                of_link[:, there] = known.best[numbers], known.counts[numbers]
                sums = [batch.column(i + 3).to_numpy() + aligned.per_text(of_link[i]) for i in (0, 1)]
                links = aligned.per_text(np.ones(len(there)))
                groups = aligned.written(labels, ids_a, ids_b) if last else [None] * batch.num_rows
                ids = [pa.nulls(batch.num_rows, pa.list_(pa.int32()))] * 2 if last else cuts
                numeric = [pa.array(x) for x in (aligned.n_a, aligned.n_b, aligned.groups, links, *sums)]
                yield pa.record_batch([batch.column(0), *ids, *numeric, pa.array(groups, pa.string())], names)

        names = ["id", "a", "b", *counted, "groups"]
        return run

    kind = f"id {docs.dtypes[0][1]}, a array<int>, b array<int>, {', '.join(f'{c} long' for c in counted)}, groups string"
    for i in range(cuts):
        of_slice = pairs.where(in_slice == i).toArrow().column(0).to_numpy()
        counts = PairCounts(of_slice, ids_b)
        counts.fill(_summed(found.where(in_slice == i), context.broadcast(counts), len(of_slice)))
        last = i == cuts - 1
        rows = rows.select("id", "a", "b", "n_best", "count_sum").mapInArrow(look_up(context.broadcast(counts), last), kind)
        rows = rows if last else stored(rows, "aligned")
    return rows.drop("a", "b").withColumnRenamed("id", id_col)


def alignment_report(docs: DataFrame) -> DataFrame:
    """How each document's byte-level tokens and pieces correspond; groups as a digest, empty without tokens.

    The rows are stored, so that the last pass over the ids works in short batches like the others.
    """
    aligned = align_documents(docs, load_tokenizers())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
