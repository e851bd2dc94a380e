"""Byte-level BPE: encoding documents to token ids and decoding them back.

A text is cut at the vocabulary's special tokens and then into words. Each word
becomes a doubly linked list of byte symbols with a heap of merge candidates, by
rank and then position; candidates whose symbols have changed since are skipped.
In short words the next candidate is found by looking at all of them, which is faster.
Words repeat, so each task remembers the ids of words it has met lately. Decoding
concatenates vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.llm.words import slices

#: White space as byte-level vocabularies define it (the Unicode property, without control codes).
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The word pattern that byte-level vocabularies of this kind are made with.
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Words whose ids a task remembers, in two halves: when the newer one is full, the older one is forgotten.
REMEMBERED_WORDS = 100_000
_SHORT = 64


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (the JSON format of byte-level BPE)."""

    def __init__(self, spec: str):
        self.spec = spec
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def __reduce__(self):
        return BytePairCodec, (self.spec,)

    @cached_property
    def tables(self):
        spec = json.loads(self.spec)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        merges, made = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges.setdefault((vocab[a], vocab[b]), rank)
            made.append(vocab[a + b])
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        value = {letter: b for b, letter in enumerate(letters)}
        strings = {i: bytes(value[c] for c in s) for s, i in vocab.items() if s not in special}
        strings |= {i: s.encode() for s, i in special.items()}
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        return [vocab[x] for x in letters], (merges, made), special, strings, cut, regex.compile(WORD)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        first, (merges, made) = self.tables[:2]
        ids: list[int] = [first[b] for b in word]
        if len(ids) <= _SHORT:
            return self._merge_short(ids, merges, made)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue  # stale: one of the two symbols has been merged since
            ids[i], ids[j] = made[rank], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (new := (ids[k], ids[after[k]])) in merges:
                    heapq.heappush(heap, (merges[new], k, new))
        return [x for x in ids if x >= 0]

    @staticmethod
    def _merge_short(ids: list[int], merges: dict[tuple[int, int], int], made: list[int]) -> list[int]:
        none = len(made)
        ranks = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            ids[i : i + 2] = [made[rank]]
            del ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    ranks[k] = merges.get((ids[k], ids[k + 1]), none)
        return ids

    def remembered(self, word: str) -> bytes:
        """The ids of one word as the bytes of 32-bit numbers, which take less memory than an array."""
        ids = self.words.get(word)
        if ids is None:
            ids = self.older_words.get(word)
            if ids is None:
                ids = np.array(self.merge(word.encode("utf-8", "replace")), np.int32).tobytes()
            if len(word) < 100:
                if len(self.words) >= REMEMBERED_WORDS // 2:
                    self.older_words, self.words = self.words, {}
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        _, _, special, _, cut, word = self.tables
        found, start = [], 0
        for m in [*cut.finditer(text), None]:
            found += map(self.remembered, word.findall(text, start, m.start() if m else len(text)))
            if m:
                found.append(np.int32(special[m[0]]).tobytes())
                start = m.end()
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tables[3].__getitem__, ids)).decode("utf-8", "replace")


def load_codec(path: str | None = None) -> BytePairCodec:
    """The codec of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return BytePairCodec(f.read())


def _with_column(df: DataFrame, source: str, name: str, kind: str, build) -> DataFrame:
    """The frame with one more column (or a replaced one), made from column ``source`` batch by batch."""
    columns = [F.col(f"`{c}`") for c in df.drop(name).columns]
    rows = df.select(F.struct(*columns).alias("row"), df[f"`{source}`"].alias("given"))

    def run(batches):
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), build(batch.column(1))], ["row", "made"])

    made = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, made {kind}")
    return made.select("row.*", F.col("made").alias(name))


def encode_documents(docs: DataFrame, codec: BytePairCodec, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The rows with their text's token ids as array<int>; a null or empty text has none.

    Every row and column stays, repeats and nulls included; a column already named
    ``ids_col`` is replaced. Special tokens written out in a text become their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def build(texts: pa.Array) -> pa.Array:
        found = [shared.value.encode(x or "") for x in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))

    return _with_column(docs, text_col, ids_col, "array<int>", build)


def decode_documents(tokens: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """The rows with the text of their token ids; null ids give an empty text. An unknown id fails."""
    shared = tokens.sparkSession.sparkContext.broadcast(codec)

    def build(ids: pa.Array) -> pa.Array:
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        return pa.array([shared.value.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return _with_column(tokens, ids_col, text_col, "string", build)


def sha256_of_ids(ids: Column) -> Column:
    """Digest of token ids: lowercase hex of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256)


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    codec = load_codec()
    tokens = encode_documents(docs.select("doc_id", "text"), codec).drop("text")
    decoded = decode_documents(tokens, codec)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_of_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
