"""Language identification by character n-grams.

A text becomes a TF-IDF vector of hashed runs of one to three characters. A sparse
multinomial logistic regression, trained by follow-the-regularised-leader with an
elastic-net penalty, gives each language a weight, and a temperature fitted on rows
kept out of training turns weights into probabilities that can be trusted.

Document frequencies are counted over every training row. The regression itself is
fitted on a bounded sample of them, ``SAMPLE_PER_LANGUAGE`` rows a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.llm.words import slices

SLOTS = 1 << 16
LONGEST_RUN = 3
SAMPLE_PER_LANGUAGE = 600
#: What is predicted for a text that is null or has no letter.
UNDETERMINED = "und"
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Slots and counts of a whole text's character runs; None if it has no letter.

    Letters are lower-cased; anything between letters is one space.
    """
    counts, some = np.zeros(SLOTS, np.int64), False
    for start in range(0, len(text or ""), _PIECE):  # long texts a piece at a time
        codes = np.frombuffer(text[start : start + _PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        is_letter = _letters()[codes]
        if not is_letter.any():
            continue
        some = True
        codes = np.where(is_letter, codes, np.uint32(32))
        codes = codes[np.append(True, is_letter[1:] | is_letter[:-1])]
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        runs = np.zeros(len(codes), np.uint32)
        for length in range(LONGEST_RUN):
            runs = (runs[: len(codes) - length] + codes[length:]) * np.uint32(0x9E3779B1)
            runs = runs ^ (runs >> np.uint32(15))
            counts += np.bincount(runs >> np.uint32(16), minlength=SLOTS)
            runs = runs[:-1]
    if not some:
        return None
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


@dataclass
class LanguageModel:
    """Trained weights; languages are in the order of the weights' rows."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, grams: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = grams
        values = (1 + np.log(counts)) * self.idf[slots]
        return slots, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = gram_counts(text) if self.languages else None
        if grams is None:
            return UNDETERMINED, 0.0
        slots, values = self.vector(grams)
        chances = _softmax(self.weights[:, slots] @ values / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_the_leader(model, rows, labels, epochs=4, rate=0.5, l1=1e-4, l2=1e-4) -> None:
    """Train the weights: per coordinate, the minimiser of all past gradients and both penalties."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(slots):
        part = z[:, slots]
        return np.where(np.abs(part) <= l1, 0, (np.sign(part) * l1 - part) / ((1 + np.sqrt(n[:, slots])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            w = leader(slots)
            error = _softmax(w @ values)
            error[labels[i]] -= 1
            g = error[:, None] * values
            squares = n[:, slots] + g * g
            z[:, slots] += g - (np.sqrt(squares) - np.sqrt(n[:, slots])) / rate * w
            n[:, slots] = squares
    model.weights = leader(np.arange(SLOTS))


def _calibrate(model, rows, labels) -> None:
    """The temperature with the least log loss on rows that training has not seen."""
    logits = np.array([model.weights[:, slots] @ values for slots, values in rows])

    def loss(log_t: float) -> float:
        chances = _softmax(logits / np.exp(log_t))
        return -np.log(np.maximum(chances[np.arange(len(labels)), labels], 1e-12)).mean()

    model.temperature = float(np.exp(min(np.linspace(-3, 2, 101), key=loss)))


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each slot occurs; index SLOTS holds the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]):
        found = np.zeros(SLOTS + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                if grams := gram_counts(text):
                    found[grams[0]] += 1
                    found[SLOTS] += 1
        slots = np.flatnonzero(found)
        yield pa.record_batch([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    rows = texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SLOTS + 1)
    counts[[r["slot"] for r in rows]] = [r["n"] for r in rows]
    return counts


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """(text, lang): about ``per_language`` different texts of each language, or all if it has fewer.

    They are chosen by a hash of the text. Copies count and come once.
    """
    texts = labelled.select("text", "lang", F.xxhash64("text").alias("key"))
    rates = texts.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count_distinct("key")).alias("rate"))
    draw = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    drawn = texts.join(F.broadcast(rates), "lang").where(draw < F.col("rate"))
    return drawn.dropDuplicates(["lang", "key"]).select("text", "lang")


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from a frame (text, lang); rows without a text or a language are left out.

    About ``per_language`` different texts of each language (all, if it has fewer) are
    brought to the driver as vectors; every fifth fits the temperature.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = _document_frequencies(labelled.select("text"))
    idf = np.log((1 + counts[SLOTS]) / (1 + counts[:SLOTS])) + 1
    sample = training_sample(labelled, per_language)

    def run(batches):
        for batch in slices(batches):
            grams = [gram_counts(x) for x in batch.column(0).to_pylist()]
            keep = [i for i, x in enumerate(grams) if x]
            columns = [pa.array([grams[i][k].astype(np.int32) for i in keep], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.record_batch([*columns, batch.column(1).take(pa.array(keep, pa.int64()))], ["slots", "counts", "lang"])

    table = sample.mapInArrow(run, "slots array<int>, counts array<int>, lang string").toArrow()
    found = sorted(zip(table["lang"].to_pylist(), table["slots"], table["counts"], strict=True), key=lambda x: (x[0], x[1].values.to_numpy().tobytes()))
    languages = sorted({x[0] for x in found})
    model = LanguageModel(languages, idf, np.zeros((len(languages), SLOTS)))
    if not found:
        return model
    rows = [model.vector((a.values.to_numpy(), b.values.to_numpy())) for _, a, b in found]
    labels = np.array([languages.index(x[0]) for x in found])
    held = np.arange(len(rows)) % 5 == 4
    _follow_the_leader(model, [r for r, h in zip(rows, held, strict=True) if not h], labels[~held])
    if held.any():
        _calibrate(model, [r for r, h in zip(rows, held, strict=True) if h], labels[held])
    model.weights = model.weights.astype(np.float32)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows with columns lang_pred and score (0 to 1), which replace any of these names.

    A text that is null or has no letter gets ``und`` and 0, as does every text if
    nothing could be learned. Ties go to the language that comes first by name.
    All rows stay, repeats included.
    """
    kept = docs.drop("lang_pred", "score")
    rows = kept.select(F.struct(*[f"`{c}`" for c in kept.columns]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            found = [shared.value.predict(x) for x in batch.column(1).to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.record_batch([batch.column(0), *columns], ["row", "lang_pred", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, lang_pred string, score double").select("row.*", "lang_pred", "score")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds if isinstance(doc_id, str) else F.crc32(doc_id) % folds


def document_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learned from three folds of four."""
    held = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held).select("text", "lang"))
    return identify_language(docs.select("doc_id", "text", held.alias("held_out")), model).drop("text")
