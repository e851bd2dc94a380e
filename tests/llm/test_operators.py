"""Corpus operators on small made-up texts: exact results, round trips and odd rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcensus.llm import bpe, language, lattice_lm, line_dedup, merkle, mixing, personal_data, resampling, vectors

# Columns that operators make themselves are there already, under other types.
SCHEMA = "doc_id long, text string, lang string, source string, score string, row string, spans int, n long, mix_block string"
LONG = "word " * 60_000 + "x" * 50_000
TEXTS = [None, "", " \n", "12 34", "Hello there, it's me.\nBye", "Hello there, it's me.\nBye", LONG, "naïve café 東京 <|endoftext|> 🙂"]


def frame(spark, texts, langs=None, sources=None):
    n = len(texts)
    return spark.createDataFrame(
        list(zip(range(n), texts, langs or [None] * n, sources or [None] * n, *[["a"] * n] * 2, *[[1] * n] * 2, ["b"] * n, strict=True)), SCHEMA
    )


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_tokenizers_library_and_decode_back(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.load_codec()
    tokens = bpe.encode_documents(frame(spark, TEXTS), codec)
    rows = by_id(bpe.decode_documents(tokens, codec))
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i]["token_ids"] == known.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded"] == (text or "") and rows[i]["text"] == text and rows[i]["row"] == "a"


def test_codec_remembers_few_words_and_keeps_frequent_ones(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 1000)
    codec, known = bpe.load_codec(), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    merged, merge = [], codec.merge
    monkeypatch.setattr(codec, "merge", lambda word: merged.append(word) or merge(word))
    for i in range(300):  # made-up words, one of them in every text
        text = " often " + " ".join(f"w{chr(97 + k)}{'xyz'[i % 3] * (i // 3 + 1)}q" for k in range(10))
        assert codec.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids
    assert merged.count(b" often") == 1
    assert len(codec.words) + len(codec.older_words) <= 1000



def test_languages_are_told_apart_on_rows_kept_out(spark):
    rng = np.random.default_rng(1)
    parts = {"xa": ["ta", "ko", "ri", "mu"], "xb": ["sch", "lung", "eß", "ter"], "xc": ["ción", "los", "que", "ña"]}
    langs = [list(parts)[i % 3] for i in range(150)]
    texts = [" ".join("".join(rng.choice(parts[x], 3)) for _ in range(30)) for x in langs]
    docs = frame(spark, texts + TEXTS, langs + [None] * len(TEXTS))
    model = language.train_language_model(docs.where("doc_id < 120").select("text", "lang"))
    found = by_id(language.identify_language(docs, model))
    assert all(found[i]["lang_pred"] == langs[i] and 0.5 < found[i]["score"] <= 1 for i in range(120, 150))
    assert [found[150 + i]["lang_pred"] for i in range(4)] == ["und"] * 4 and len(found) == 158
    nothing = language.train_language_model(docs.where("false").select("text", "lang"))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_out_the_training_texts(spark):
    texts = ["one text that is copied"] * 3000 + [f"text number {i}" for i in range(400)]
    labelled = frame(spark, texts, ["xa"] * len(texts))
    drawn = [r["text"] for r in language.training_sample(labelled, 100).collect()]
    assert len(drawn) == len(set(drawn)) and 60 < len(drawn) < 140
    assert {r["text"] for r in language.training_sample(labelled, 401).collect()} == set(texts)


def test_mix_keeps_every_row_and_meets_the_repetition_limit(spark):
    sources = ["big"] * 300 + ["small"] * 30 + [None] * 20
    docs = frame(spark, ["ten words " * 5] * 349 + [None], sources=sources)
    rows = mixing.mix_sources(docs, repetition_limit=3, block_tokens=500).collect()
    times = Counter(r["doc_id"] for r in rows)
    of = Counter(r["source"] for r in rows)
    assert set(times) == set(range(350)) and of["big"] == 300 and max(times.values()) == 3
    assert 2.9 <= of[None] / 20 <= 3.05 and 1 < of["small"] / 30 < of[None] / 20
    for block, n in Counter(r["mix_block"] for r in rows if r["source"] == "big").items():
        assert abs(n - 300 / (1 + max(r["mix_block"] for r in rows))) <= 1.01, block
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    power = mixing.mixing_exponent(shares, entropy=1.0)
    weights = np.array([0.7, 0.2, 0.1]) ** power
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_personal_data_equals_plain_patterns(spark):
    card = "4111 1111 1111 1111"
    texts = [
        *TEXTS, f"🙂 a@b.c_d@e.fg 1.2.3.4.5.6.7.8 300.1.1.1 {card} 4111-1111-1111-1112 +49 (30) 123.456-78 ", "1 " * 9000, "a" * 90_000 + "@x.yz",
        "iban GB82 WEST 1234 5698 7654 32; SSN 078-05-1120; part 078-05-1120-9", "0.0.0.0 007.008.255.1 1.2.3.256 " * 300,
    ]  # made-up data; the card and account numbers are published examples
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    rows = by_id(personal_data.personal_data_digests(frame(spark, texts)))
    for i, text in enumerate(texts):
        found = [(m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, (p, ok)) in enumerate(patterns.items())
                 for m in (re.finditer(p, text or "") if i != 10 or k == "ip" else []) if ok(m[0])]
        if i != 10:
            assert rows[i]["base_sha256"] == hashlib.sha256(",".join(x for *_, x in sorted(found)).encode()).hexdigest(), i
    assert rows[10]["n_email"] == 1
    assert [x.split(":")[0] for x in rows[11]["spans"].split(",")] == ["iban", "national_id"]


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["BE68 5390 0754 7034", "ES9121000418450200051332", "AT611904300234573201", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"{n}{after}" for n in numbers for after in (" BIC GEBABEBB", " EUR 50", " 12", ".", "")]
    # The numbers are published examples, the texts around them made up.
    rows = by_id(personal_data.find_personal_data(frame(spark, texts)))
    for i, text in enumerate(texts):
        assert [(x["start"], x["end"]) for x in rows[i]["spans"] if x["kind"] == "iban"] == [(0, len(numbers[i // 5]))], text


def test_text_probability_sums_over_all_cuts(spark):
    pieces = lattice_lm.PieceLattice({b" ": -1.0, b"a": -2.0, b"b": -2.5, b"ab": -3.0, b" a": -2.2}, -1.0)
    cuts = [-1 - 2 - 2.5, -1 - 3.0, -2.2 - 2.5]
    assert math.isclose(pieces.score(b"ab"), math.log(sum(map(math.exp, cuts))))
    docs = frame(spark, ["a b a", "a zz", *TEXTS])
    rows = by_id(lattice_lm.score_texts(docs, F.col("doc_id") != 1, lattice_lm.load_pieces()))
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(["a b a", "a zz", *TEXTS])}
    counts = Counter(w for i, ws in words.items() if i != 1 for w in ws)
    total = counts.total() + 0.1 * (len(counts) + 1)
    for i, ws in words.items():
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 0.1) / total) for w in ws), rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert rows[i]["train_tokens"] == counts.total() and -math.inf < rows[i]["score"] < 0


def test_words_scored_together_equal_words_scored_alone():
    pieces, rng = lattice_lm.load_pieces(), np.random.default_rng(5)
    words = [bytes(rng.choice(list(b"aeinstr\xc3\xa9"), n)) for n in [1, 2, 64, 65, 300, *rng.integers(1, 30, 200)]] + [b"", b"the"]
    assert np.allclose(pieces.score_words(words), [pieces.score(w) for w in words], rtol=1e-12)
    short = [w for w in words if 0 < len(w) <= 64]
    times, alone = rng.integers(1, 9, len(short)), Counter()
    for word, n in zip(short, times.tolist(), strict=True):
        pieces.expected(word, n, alone)
    together = lattice_lm.Lattices(pieces, short).expected(times)
    assert np.allclose(together, [alone[p] for p in pieces.trie[0][: len(together)]], rtol=1e-9)


def test_neighbours_equal_comparison_with_all(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(300, 8)).astype(np.float32)
    values[50:90] = values[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] + [0.0] * 6), (904, [math.nan] * 8), (905, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>")
    got = vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id > 800"), k=7).collect()
    exact = values.astype(np.float64)
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == np.lexsort((np.arange(300), -scores))[:7].tolist()
    assert {r["query_id"] for r in got} == set(range(0, 300, 20))


def test_site_boilerplate_goes_and_copies_keep_their_lines(spark):
    texts = [f"Menu\nstory {i}\n\n menu of {i}" for i in range(20)] + ["copied text\nof two lines"] * 30 + TEXTS
    sources = ["a"] * 50 + [None] * len(TEXTS)
    rows = by_id(line_dedup.drop_boilerplate(frame(spark, texts, sources=sources), ratio=0.5))
    assert [rows[i]["text"] for i in range(20)] == [f"story {i}\n\n menu of {i}" for i in range(20)]
    assert [rows[i]["text"] for i in range(20, len(texts))] == texts[20:]


def test_the_ratio_decides_on_small_sites_too(spark):
    texts = ["Menu\none", "Menu\ntwo", "Menu\nalone"]
    rows = by_id(line_dedup.drop_boilerplate(frame(spark, texts, sources=["a", "a", "b"]), ratio=0.1))
    assert [rows[i]["text"] for i in range(3)] == ["one", "two", "Menu\nalone"]


def test_fingerprints_locate_edits_and_follow_the_order_of_ids(spark):
    text = " ".join(f"Sentence number {i} stands here." for i in range(100))
    edited = text.replace("number 50 ", "number fifty ")
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    [(start, end)] = merkle.edited_spans(a, b)
    assert "number 50 " in text[start:end] and end - start < 80
    assert 0.95 < merkle.likeness(a, b) < 1 == merkle.likeness(a, a) and merkle.likeness(a, merkle.fingerprint("Other.")) == 0
    texts = [*TEXTS, text, edited, *[f"text {i}" for i in range(200)]]
    rows = by_id(merkle.compare_with_edits(frame(spark, texts)))
    for i, x in enumerate(texts):
        x, following = x or "", texts[(i + 1) % len(texts)] or ""
        changed = x[: len(x) - len(x) // 4] + following[: len(x) // 4]
        assert rows[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[i]["fingerprint"] == merkle.fingerprint(x)


def test_documents_with_large_ids_all_have_a_fingerprint(spark):
    ids = [(-1) ** i * ((1 << 62) + 1001 * i + 1) for i in range(300)]
    docs = spark.createDataFrame([(x, f"text of {x}") for x in ids], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in merkle.compare_with_edits(docs).collect()) == sorted(ids)


def test_resampling_prefers_texts_like_the_target(spark):
    texts = [("good plain words here " if i % 2 else "zx qq ## @@ ") * 10 for i in range(200)] + TEXTS
    docs = frame(spark, texts)
    found = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 60").select("doc_id"), 90)
    ids = [r["doc_id"] for r in found.collect()]
    assert len(ids) == len(set(ids)) == 90 and sum(i % 2 for i in ids if i < 200) >= 80
    many = spark.range(30_000).select("id", (F.col("id") % 1000).cast("double").alias("v"))
    for k in (0, 1, 29, 31, 12_345, 30_000):
        got = sorted((r["v"], -r["id"]) for r in resampling.top_k(many, "v", "id", k).collect())
        assert got == sorted(((i % 1000) * 1.0, -i) for i in range(30_000))[30_000 - k :]


@pytest.mark.parametrize("name", ["bpe", "language", "mixing", "personal", "lattice", "lines", "merkle", "vectors", "resampling"])
def test_empty_tables_give_empty_results(spark, name):
    docs = spark.createDataFrame([], SCHEMA)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    result = {
        "bpe": lambda: bpe.token_digests(spark, docs),
        "language": lambda: language.document_languages(spark, docs),
        "mixing": lambda: mixing.mix_sources(docs),
        "personal": lambda: personal_data.personal_data_digests(docs),
        "lattice": lambda: lattice_lm.score_documents(docs),
        "lines": lambda: line_dedup.drop_boilerplate(docs),
        "merkle": lambda: merkle.compare_with_edits(docs),
        "vectors": lambda: vectors.nearest_neighbours(empty, empty),
        "resampling": lambda: resampling.resample(docs, docs.select("doc_id"), 5),
    }[name]()
    assert result.collect() == []


def test_columns_whose_names_clash_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb", "s"), (2, "a\nc", "s"), (3, "d", "s")], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "1 as mix_row", "2 as mix_note", "3 as boilerplate_of_host", "4 as of_host", "5 as in0", "6 as host")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix_tokens", "mix_epoch", "mix_block", "mix_place"]
    kept = line_dedup.drop_boilerplate(docs, ratio=0.5)
    assert kept.columns == docs.columns and {tuple(r)[1:] for r in kept.collect()} == {(x, "s", 1, 2, 3, 4, 5, 6) for x in "bcd"}
    assert {tuple(r)[3:9] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6)}


def test_lines_go_by_a_plain_count_of_pages(spark):
    rng = np.random.default_rng(9)  # made-up lines
    pages = [(i, "\n".join(f"line {k}" for k in rng.integers(0, 40, rng.integers(0, 9))), f"site {rng.integers(4)}") for i in range(300)]
    different = {(text, host) for _, text, host in pages}
    held = Counter((host, line) for text, host in different for line in set(text.split("\n")) if line)
    sizes = Counter(host for _, host in different)
    over = {(host, line) for (host, line), n in held.items() if n > 1 and n > 0.12 * sizes[host]}
    got = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"), ratio=0.12))
    for i, text, host in pages:
        assert got[i]["text"] == "\n".join(x for x in text.split("\n") if (host, x) not in over)
