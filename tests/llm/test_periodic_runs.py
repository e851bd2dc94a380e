"""Periodic runs against a search of all periods, on made-up words."""

import hashlib
import random

import numpy as np
import pytest

from fieldcensus.llm.periodic_runs import find_runs, run_report, runs


def brute(words, least=12):
    """Runs by comparing every word with that one period before, for all periods."""
    found = set()
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            part = words[i : j + p]
            if len(part) >= max(least, 2 * p) and all(part[q:] != part[:-q] for q in range(1, p)):
                found.add((i, len(part), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    n, kinds = rng.randrange(90), rng.choice([1, 2, 3, 5, 30])
    words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    if n > 20 and rng.random() < 0.6:
        a, p = rng.randrange(n), 1 + rng.randrange(12)
        words = words[:a] + [words[min(n - 1, a + (i - a) % p)] for i in range(a, n)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        words = made_up_words(rng)
        got = runs(np.array([int(w[1:]) for w in words], np.int64))
        assert [tuple(r) for r in got.tolist()] == brute(words)


def test_documents_keep_each_period_once(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "so  it\ngoes " * 6, "É é " * 12, "la " * 50_000, *[" ".join(made_up_words(rng)) for _ in range(60)]]
    rows = [(i if i else None, t, "x", [1]) for i, t in enumerate(texts)] + [(4, texts[4], "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>")
    found, report = find_runs(docs).collect(), run_report(docs).collect()
    assert len(found) == len(report) == len(rows)
    by_id = {r["doc_id"]: r for r in report}
    for r in found:
        words = (texts[r["doc_id"] or 0] or "").split()
        expected = brute(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r["runs"]] == expected
        dropped = {i for a, n, p in expected for i in range(a + p, a + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["collapsed"] == kept
        of, longest = by_id[r["doc_id"]], min(expected, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (of["n_runs"], of["start"], of["length"], of["period"]) == (len(expected), *longest)
        assert of["exponent_milli"] == (1000 * longest[1] // longest[2] if expected else None)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in expected)
        assert of["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert of["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table_and_short_bound(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        runs(np.arange(20), least=5)
