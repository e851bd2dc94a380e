"""MinHash groups against a comparison of all pairs, on made-up words."""

import random

import numpy as np

from fieldcensus.llm.minhash import BANDS, bands, minima, near_duplicates
from tests.llm.test_ngram_join import SCHEMA, brute


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One"), (1004, "one "), (1005, "É a"), (1006, "é a")]
    for size in (4, 6, 9, 14, 25, 40, 90, 300):
        for _ in range(4):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(99)) for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                text = base[rng.randrange(3) :]
                for _ in range(edits * size // 60 + (edits > 1)):
                    text[rng.randrange(len(text))] = f"new{rng.randrange(1000)}"
                rows.append((len(rows), "  ".join(text).title()))
    rows.append(rows[20])
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    for width in (2, 5):
        got = sorted(tuple(r) for r in near_duplicates(docs, width, 80).collect())
        assert got == brute(rows, width, 80)


def test_a_chain_through_a_crowded_band_stays_whole(spark):
    """Each text links with the next one only, although all share most of their words."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[12 * i : 12 * i + 200])) for i in range(15)] + [(99, " ".join(words[:90]))]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in near_duplicates(docs, 2, 80).collect()) == brute(rows, 2, 80)


def test_linked_sets_share_a_band():
    rng = np.random.default_rng(6)
    for size in (5, 20, 300, 5000):
        for _ in range(60):
            union = np.unique(rng.integers(1 << 63, size=size, dtype=np.uint64))
            missing = rng.permutation(len(union))[: len(union) // 5]
            cut = rng.integers(len(missing) + 1)
            a, b = (bands(minima(np.delete(union, m))) for m in (missing[:cut], missing[cut:]))
            assert len(set(a.tolist())) == BANDS and set(a.tolist()) & set(b.tolist())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
