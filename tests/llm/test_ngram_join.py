import random

import numpy as np
import pytest

from fieldcensus.llm import ngram_join
from fieldcensus.llm.bucket_links import component_ids
from fieldcensus.llm.ngram_join import near_duplicates, signatures

SCHEMA = "doc_id long, text string, id string, set_key string"


def brute(rows, width, percent):
    """Component and set size of every row by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                old, new = label[i], label[j]
                label = [new if c == old else c for c in label]
    least = {}
    for (doc_id, _), c in zip(rows, label, strict=True):
        least[c] = min(least.get(c, doc_id), doc_id)
    return sorted((r[0], len(s), least[c]) for r, s, c in zip(rows, sets, label, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, width, percent):
    rng = random.Random(percent)  # made-up words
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
    got = sorted(tuple(r) for r in near_duplicates(docs, width, percent).collect())
    assert got == brute(rows, width, percent)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in (4, 5, 9, 10, 18, 20, 37, 60, 250, 2000):
        for percent in (60, 80, 90):
            for _ in range(30):
                union = np.unique(rng.integers(1 << 63, size=size, dtype=np.uint64))
                missing = rng.permutation(size)[: size * (100 - percent) // 100]
                cut = rng.integers(len(missing) + 1)
                a, b = np.delete(union, missing[:cut]), np.delete(union, missing[cut:])
                assert len(missing) == 0 or set(signatures(a, percent)) & set(signatures(b, percent))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_many_near_copies_hand_on_few_links(spark, monkeypatch):
    """Copies of one text, most of them so much edited that they link only with the few that are not."""
    rng = random.Random(5)  # made-up words; with this seed the first hubs are much edited copies
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(240):
        text = list(base)
        for at in rng.sample(range(200), 1 if i % 6 == 0 else 6):
            text[at] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    handed = []
    monkeypatch.setattr(ngram_join, "component_ids", lambda r, links, c: handed.append(links.count()) or component_ids(r, links, c))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in near_duplicates(docs, 3, 80).collect())
    assert got == brute(rows, 3, 80)
    assert handed[0] < 2 * len(rows)
