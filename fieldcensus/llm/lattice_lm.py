"""Scoring texts with a unigram model over subwords, summed over every way to cut them.

The pieces are those of an existing byte-level vocabulary. Each word is a lattice of all
its cuts into pieces, and a forward recursion in log space adds up their probabilities.
The pieces' first scores follow their rank in the vocabulary; they are then re-estimated
from how often each piece is expected in all words of the training texts. The lattices of
many short words are worked through together, one place at a time; long words go one by one.

A plain word model with additive smoothing is computed beside it. Its most frequent words,
``FREQUENT_WORDS`` at most, are sent to all tasks; the other words of a text are looked up
by a join, so every count is exact however large the vocabulary grows. Each different word
of the corpus is scored once.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.language import fold
from fieldcensus.llm.words import slices, words_of
from fieldcensus.scratch import stored

FREQUENT_WORDS = 250_000
SMOOTHING = 0.1
_HELD_WORDS = 500_000
#: Bytes of a word that is worked through together with others, and how many words at a time.
_SHORT, _TOGETHER = 64, 2000
#: The end of a text among the words, none of which is empty.
END = b""


@dataclass
class PieceLattice:
    """Log probabilities of pieces and of a text's end. A word's pieces begin with a space."""

    scores: dict[bytes, float]
    end: float
    longest: int = 0

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=0)

    def edges(self, word: bytes) -> list[list[tuple[int, float]]]:
        """For each place in the word, the pieces that end there: (start, score)."""
        score, text = self.scores.get, b" " + word
        return [
            [(i, s) for i in range(max(0, j - self.longest), j) if (s := score(text[i:j])) is not None]
            for j in range(1, len(text) + 1)
        ]

    def forward(self, edges) -> list[float]:
        total = [0.0]
        for ending in edges:
            terms = [total[i] + s for i, s in ending]
            most = max(terms)
            total.append(most + math.log(sum([math.exp(t - most) for t in terms])))
        return total

    def score(self, word: bytes) -> float:
        """The log probability of one word."""
        return self.forward(self.edges(word))[-1] if word else self.end

    def expected(self, word: bytes, n: int, into: dict[bytes, float]) -> None:
        """Add how often each piece is expected in ``n`` occurrences of the word."""
        edges, text = self.edges(word), b" " + word
        forward = self.forward(edges)
        share = [0.0] * len(text) + [float(n)]  # of the occurrences, those with a cut at each place
        for j in range(len(text), 0, -1):
            if share[j]:
                for i, s in edges[j - 1]:
                    part = share[j] * math.exp(forward[i] + s - forward[j])
                    share[i] += part
                    into[text[i:j]] += part


    @cached_property
    def trie(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All beginnings of pieces, their scores, and the steps between them: sorted (beginning * 256 + byte), next one."""
        numbers = {b"": 0}
        for piece in self.scores:
            for j in range(1, len(piece) + 1):
                numbers.setdefault(piece[:j], len(numbers))
        names = list(numbers)
        steps = np.array([numbers[p[:-1]] * 256 + p[-1] for p in names[1:]], np.int64)
        order = np.argsort(steps)
        return names, np.array([self.scores.get(p, -np.inf) for p in names]), steps[order], order + 1

    def score_words(self, words: list[bytes]) -> list[float]:
        """The log probability of each word."""
        short = [w for w in words if 0 < len(w) <= _SHORT]
        found = iter(Lattices(self, short).scores().tolist() if short else [])
        return [next(found) if 0 < len(w) <= _SHORT else self.score(w) for w in words]


class Lattices:
    """The lattices of several words, side by side. A word of n bytes has n + 2 places, as its pieces begin with a space."""

    def __init__(self, pieces: PieceLattice, words: list[bytes]):
        _, scores, steps, after = pieces.trie
        text = np.frombuffer(b"".join([b" " + w for w in words]), np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes)
        word, left = np.repeat(np.arange(len(words)), sizes), np.repeat(ends, sizes) - np.arange(len(text))
        self.first, self.last = ends - sizes + np.arange(len(words)), ends + np.arange(len(words))
        at, node, edges = np.arange(len(text)), np.zeros(len(text), np.int64), []
        for size in range(1, pieces.longest + 1):
            inside = left[at] >= size
            at, node = at[inside], node[inside]
            wanted = node * 256 + text[at + size - 1]
            step = np.minimum(np.searchsorted(steps, wanted), len(steps) - 1)
            known = steps[step] == wanted
            at, node = at[known], after[step[known]]
            if not len(at):
                break
            whole = scores[node] > -np.inf
            start = at[whole] + word[at[whole]]
            edges.append((start, start + size, node[whole]))
        start, end, node = map(np.concatenate, zip(*edges, strict=True))
        place = np.arange(self.last[-1] + 1) - np.repeat(self.first, sizes + 1)
        order = np.lexsort((end, place[end]))
        self.start, self.end, self.node = start[order], end[order], node[order]
        self.score = scores[self.node]
        self.cuts = np.searchsorted(place[self.end], np.arange(1, sizes.max() + 2))
        self.total = np.zeros(len(place))
        for i, j in zip(self.cuts, self.cuts[1:]):
            terms, to = self.total[self.start[i:j]] + self.score[i:j], self.end[i:j]
            heads = np.flatnonzero(np.diff(to, prepend=-1))
            most = np.maximum.reduceat(terms, heads)
            parts = np.exp(terms - np.repeat(most, np.diff(heads, append=len(to))))
            self.total[to[heads]] = most + np.log(np.add.reduceat(parts, heads))

    def scores(self) -> np.ndarray:
        return self.total[self.last]

    def expected(self, times: np.ndarray) -> np.ndarray:
        """How often each beginning in the trie is expected as a piece, if the words occur so many times."""
        share = np.zeros(len(self.total))  # of the occurrences, those with a cut at each place
        share[self.last] = times
        parts = np.exp(self.total[self.start] + self.score - self.total[self.end])
        for i, j in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            parts[i:j] *= share[self.end[i:j]]
            np.add.at(share, self.start[i:j], parts[i:j])
        return np.bincount(self.node, parts)


def load_pieces(path: str | None = None) -> PieceLattice:
    """The pieces of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return PieceLattice({p: -math.log(r + 1) - total for p, r in ranks.items()}, math.log(0.01))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): every word of a frame (text, training), as bytes, with its count in training texts.

    The end of each text counts as an empty word.
    """

    def rows(counts):
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in slices(batches):
            for text, training in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = [*words_of(text), END]
                counts.update(words if training else dict.fromkeys(words, 0))
            if len(counts) >= _HELD_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_scores(words: DataFrame, pieces: PieceLattice, below: float) -> DataFrame:
    """The words (word, n) with their log10 probabilities: ``plain`` by the word model, ``cut`` by the pieces."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in slices(batches, _TOGETHER):
            scores = np.array(shared.value.score_words(batch.column(0).to_pylist()), np.float64) / math.log(10)
            yield pa.record_batch([*batch.columns, pa.array(scores)], ["word", "n", "cut"])

    plain = F.log10((F.col("n") + SMOOTHING) / below)
    return words.mapInArrow(run, "word binary, n long, cut double").withColumn("plain", plain)


def fit_pieces(words: DataFrame, pieces: PieceLattice) -> PieceLattice:
    """The pieces with scores re-estimated over all words of a table (word, n)."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        found: dict[bytes, float] = defaultdict(float)
        names = shared.value.trie[0]
        counts = np.zeros(len(names))
        for batch in slices(batches, _TOGETHER):
            short = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(word) > _SHORT:
                    shared.value.expected(word, n, found)
                elif word:
                    short.append((word, n))
            if short:
                words, times = zip(*short, strict=True)
                more = Lattices(shared.value, words).expected(np.array(times))
                counts[: len(more)] += more
        for i in np.flatnonzero(counts).tolist():
            found[names[i]] += counts[i]
        yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.float64())], ["piece", "n"])

    rows = words.select("word", "n").mapInArrow(run, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    ends = words.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = {bytes(r["piece"]): r["n"] for r in rows}
    total = math.log(math.fsum(counts.values()) + ends + SMOOTHING * (len(pieces.scores) + 1))
    scores = {p: math.log(counts.get(p, 0.0) + SMOOTHING) - total for p in pieces.scores}
    return PieceLattice(scores, math.log(ends + SMOOTHING) - total)


def score_texts(docs: DataFrame, training: Column, pieces: PieceLattice, text_col: str = "text") -> DataFrame:
    """The rows with n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows for which ``training`` holds. Tokens are the words and the text's
    end; n_known of them occur in training. base_score is the smoothed word model's and
    score the piece model's log10 probability of the whole text. Null texts count as
    empty, and an empty text is its end. All rows stay, repeats included; columns of
    these names are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    text = F.col(f"`{text_col}`").cast("string")
    counts = stored(count_words(docs.select(text, F.coalesce(training, F.lit(False)))), "word-counts")
    seen = counts.where("n > 0")
    n, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = stored(_with_scores(counts, fit_pieces(seen, pieces), n + SMOOTHING * (distinct + 1)), "words")
    top = seen.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).agg(F.min("n")).first()[0] or 0
    frequent = words.where(F.col("n") > top).toArrow()  # those of the last place stay out: their number has no bound
    values = zip(frequent["plain"].to_pylist(), frequent["cut"].to_pylist(), strict=True)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), values, strict=True)))

    kept = docs.drop(*added)
    rows = kept.select(F.struct(*[f"`{c}`" for c in kept.columns if c != text_col]).alias("row"), text.alias("text"))
    names = ["row", "n_tokens", "n_known", "base_score", "score", "words", "times"]

    def run(batches):
        known = shared.value
        for batch in slices(batches):
            made = []
            for text in batch.column(1).to_pylist():
                words = Counter([*words_of(text), END])
                found = [(*known[w], k) for w, k in words.items() if w in known]
                rare = {w: k for w, k in words.items() if w not in known}
                sums = (sum([k for *_, k in found]), math.fsum([p * k for p, _, k in found]), math.fsum([c * k for _, c, k in found]))
                made.append((words.total(), *sums, list(rare), list(rare.values())))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), *map(pa.array, zip(*made, strict=True), kinds)], names)

    kind = rows.schema["row"].dataType.simpleString()
    schema = f"row {kind}, n_tokens long, n_known long, base_score double, score double, words array<binary>, times array<long>"
    scored = stored(rows.mapInArrow(run, schema).withColumn("key", F.monotonically_increasing_id()), "scored")
    rare = scored.select("key", F.explode(F.arrays_zip("words", "times")).alias("x")).select("key", F.col("x.words").alias("word"), "x.times")
    looked_up = rare.join(words, "word").groupBy("key").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("plain")).alias("more_plain"),
        F.sum(F.col("times") * F.col("cut")).alias("more_cut"),
    )
    whole = scored.drop("words", "times").join(looked_up, "key", "left")
    return whole.select(
        "row.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_plain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_cut", F.lit(0.0))).alias("score"),
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document, learned from nine folds of ten."""
    held = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    return score_texts(docs.select("doc_id", held.alias("held_out"), "text"), ~F.col("held_out"), load_pieces())
