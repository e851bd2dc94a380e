"""Alignment of two tokenizers against plain comparison of byte ranges, on made-up texts."""

import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest

from fieldcensus.llm import token_alignment
from fieldcensus.llm.perfect_hash import PerfectHash

TEXTS = [
    None, "", " ", "\n\n", "Hello there, it's me.", "Hello there, it's me.", "naïve café 東京 🙂🙂", "a▁b", "<s> <|endoftext|></s>",
    "tab\tand  two   spaces ", "x" * 3000, " " * 60_000 + "end", "0x41 <0x41> 1234567", "\x00 zero", "​﻿q́",
]


def brute(texts):
    """The expected row of every text: links are token pairs whose byte ranges overlap."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_of = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_of.encode_special_tokens = True
    b_of = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def ranges(pieces):
        ends = [0, *np.cumsum([len(p) for p in pieces]).tolist()]
        return list(zip(ends, ends[1:]))

    def cut(text):
        if not text:
            return [], []
        whole = (" " + text).encode()
        b = b_of.encode(text)
        pieces = [bytes([int(b_of.id_to_piece(i)[3:5], 16)]) if b_of.is_byte(i) else b_of.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(pieces) != whole:
            return [], []
        a = a_of.encode(" " + text, add_special_tokens=False).ids
        letters = token_alignment.BytePairCodec(open(os.path.join(folder, "byte_bpe_50k.json")).read()).tables[3]
        return list(zip(a, ranges([letters[i] for i in a]))), list(zip(b, ranges(pieces)))

    cuts = [cut(t) for t in texts]
    links = []
    for a, b in cuts:
        j, found = 0, []
        for i, (start, end) in a:
            while j < len(b) and b[j][1][1] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1][0] < end:
                found.append((i, b[k][0]))
                k += 1
        links.append(found)
    documents = Counter(pair for found in links for pair in set(found))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    rows = []
    for (a, b), found in zip(cuts, links, strict=True):
        ends = sorted({r[1] for _, r in a} & {r[1] for _, r in b})
        groups = [[[str(i) for i, r in side if start < r[1] <= end] for side in (a, b)] for start, end in zip([0, *ends], ends)]
        text = ";".join("|".join(map(",".join, g)) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        best = sum(documents[p] == most[p[0]] for p in found)
        rows.append((len(a), len(b), len(ends), len(found), best, sum(documents[p] for p in found), digest))
    return rows


@pytest.mark.parametrize("at_once", [8_000_000, 40])
def test_alignment_equals_a_comparison_of_ranges(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "ADDED_AT_ONCE", 2)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(["the ", "ing", " é", "Straße ", "\n", "42", "zq"]) for _ in range(rng.randrange(30))) for _ in range(30)]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a int").repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.alignment_report(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute(texts)


def test_empty_table(spark):
    assert token_alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 63, 1000, 100_000):
        keys = np.unique(rng.integers(1 << 60, size=size))
        numbers = PerfectHash(keys).numbers(keys)
        assert sorted(numbers.tolist()) == list(range(len(keys)))
    other = PerfectHash(keys).numbers(keys + 1)
    assert other.min() >= -1 and other.max() < len(keys)


def test_texts_are_read_and_cut_once(spark, scratch):
    def noted(batches):
        tempfile.mkstemp(dir=scratch)
        yield from batches

    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    read = docs.mapInArrow(noted, docs.schema)
    assert token_alignment.align_documents(read, token_alignment.load_tokenizers()).count() == len(TEXTS)
    assert len(os.listdir(scratch)) == 1


def test_only_the_first_step_loads_tokenizers_and_the_report_is_stored(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    sent, context = [], type(spark.sparkContext)
    broadcast = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    report = token_alignment.alignment_report(docs)
    assert sum(isinstance(x, token_alignment.TokenizerPair) for x in sent) == 1
    assert "MapInArrow" not in report._jdf.queryExecution().toString()
    assert report.count() == len(TEXTS)
