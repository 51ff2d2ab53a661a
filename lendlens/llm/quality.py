"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random vector; its meaning is the sum of its neighbours'
random vectors over the training texts. Words share a table of fixed size by
their hash, and each also counts as the shape of its ending, so that unknown
words are not blank. A document is the mean and spread of its word vectors, and
how often one follows itself, which a two-layer network turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.hashing import BYTE_VALUES, mixed, word_bounds, word_hashes

#: Labelled documents that a model is fitted on at most, and the longest that count among them.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 32_768
WORD_BITS = 15
DIMENSIONS = 32
HIDDEN = 24
#: Bytes by kind: small and capital letters, digits, letters beyond ASCII; the rest stand for themselves.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 97, 65, 48, 128


def word_slots(text: bytes) -> np.ndarray:
    """Two rows of places in the word table: one for the words, one for the shapes of their last three bytes."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    shapes = BYTE_VALUES[KINDS[data]]
    ending = sum(
        np.where(ends - i >= starts, shapes[np.maximum(ends - i, 0)], np.uint64(0)) * np.uint64(2 * i + 1) for i in (1, 2, 3)
    ) if len(starts) else np.empty(0, np.uint64)
    return (np.stack([word_hashes(text), mixed(ending)]) >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Unit vectors for all places of the table, summed from the random vectors of words up to two places away."""
    rng = np.random.default_rng(11)
    size = 1 << WORD_BITS
    marks = (rng.integers(0, 8, (size, DIMENSIONS)) == 0) * rng.choice([-1.0, 1.0], (size, DIMENSIONS))
    sums = np.zeros((size, DIMENSIONS))
    # One distance and kind of word at a time keeps the pairs few.
    for apart in (1, 2):
        for kind in (0, 1):
            before = np.concatenate([slots[kind, :-apart] for slots in texts])
            after = np.concatenate([slots[kind, apart:] for slots in texts])
            for d in range(DIMENSIONS):
                sums[:, d] += np.bincount(before, marks[after, d], size) + np.bincount(after, marks[before, d], size)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @staticmethod
    def pool(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Mean, spread and repetition of a document's word and ending vectors; zeros for a text without words."""
        if not slots.shape[1]:
            return np.zeros(4 * DIMENSIONS + 2, np.float32)
        parts = []
        for row in slots:
            counts = np.bincount(row)
            used = np.flatnonzero(counts)
            vectors, shares = words[used], (counts[used] / len(row)).astype(np.float32)
            mean = shares @ vectors
            # Vectors that equal the one before give away texts that repeat a word over and over.
            repeats = (row[1:] == row[:-1]).mean(keepdims=True) if len(row) > 1 else np.zeros(1)
            parts += [mean, np.sqrt(np.maximum(shares @ vectors**2 - mean**2, 0)), repeats]
        return np.concatenate(parts)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ inner + bias, 0) @ outer + last[0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))

    @classmethod
    def undecided(cls) -> QualityModel:
        """A model that has learnt nothing and scores every text 0.5."""
        width = 4 * DIMENSIONS + 2
        layers = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return cls(np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32), np.zeros(width), np.ones(width), layers)

    @classmethod
    def fit(cls, texts: list[bytes], good: np.ndarray, steps: int = 600, seed: int = 3) -> QualityModel:
        """Fits word vectors and network, then the temperature on a fifth of the texts that the network hasn't seen."""
        rng = np.random.default_rng(seed)
        slots = [word_slots(t) for t in texts]
        words = word_vectors(slots)
        pooled = np.stack([cls.pool(words, s) for s in slots]).astype(np.float64)
        aside = (rng.permutation(len(texts)) % 5 == 0) & (len(texts) > 4)
        x, y = pooled[~aside], good[~aside].astype(float)
        model = cls(words, x.mean(0), x.std(0) + 1e-3, [rng.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)])
        x = (x - model.centre) / model.scale
        first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
        for step in range(1, steps + 1):
            inner, bias, outer, last = model.layers
            hidden = np.maximum(x @ inner + bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ outer + last[0], -30, 30))) - y) / len(y)
            back = np.outer(error, outer) * (hidden > 0)
            slopes = [x.T @ back + 1e-3 * inner, back.sum(0), hidden.T @ error + 1e-3 * outer, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.01 * (slope**2 - second[i])
                model.layers[i] = model.layers[i] - 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        if aside.any():
            logits, truth = model.logits(pooled[aside]), good[aside]
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.logaddexp(0, np.where(truth, -logits, logits) / t).mean() for t in choices]
            model.temperature = float(choices[int(np.argmin(losses))])
        return model


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model fitted on a seeded sample of at most SAMPLE_DOCUMENTS labelled documents of up to SAMPLE_BYTES each.

    Rows without a text or a label are left out. Without any labelled document, the model scores every text 0.5.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    short = documents.where(F.octet_length(text) <= SAMPLE_BYTES)
    # Keys are chosen first, so that only the texts of the sample ever move.
    chosen = short.select(F.col(key).alias("_key")).join(known, "_key").orderBy(F.xxhash64("_key")).limit(SAMPLE_DOCUMENTS).distinct()
    sample = (
        short.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen), "_key")
        .orderBy(F.xxhash64("_key"), "_text")
        .limit(SAMPLE_DOCUMENTS)
        .toArrow()
    )
    if not len(sample):
        return QualityModel.undecided()
    return QualityModel.fit([t.encode() for t in sample["_text"].to_pylist()], sample["_label"].to_numpy() > 0)


def quality_score(model: QualityModel, text: str) -> Column:
    """Probability from 0 to 1 that a text is good; null counts as empty, and empty texts have a score as well."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pooled = [model.pool(model.words, word_slots((t.as_py() or "").encode())) for t in texts]
            yield pa.array(model.scores(np.stack(pooled)) if pooled else np.empty(0))

    return score(F.col(text))


def held_out(key: str) -> Column:
    """A fifth of all keys, by checksum, whose labels are never learnt."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document, from a model that knows four fifths of the labels."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id")))
    return (
        documents.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), quality_score(model, "text").alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
