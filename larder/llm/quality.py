"""Score document quality with a factorisation machine.

Inputs are hashed words and a few statistics of a text's form and length.  Besides a
weight, each input has a short vector, and every pair of inputs interacts by the
product of its vectors.  The sum over all pairs is half the difference between the
square of the sum and the sum of the squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import BYTE_VALUES, IS_BLANK, LOWER_ASCII, span_hashes, text_blocks, word_spans

BUCKETS = 1 << 15
RANK = 8
TRAIN_ROWS = 6_000
ACCEPT = 0.7

KINDS = np.zeros(256, np.int64)  # 0 other, then letter, capital, digit, mark, blank, part of a longer character
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 3, 6
KINDS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 4
KINDS[IS_BLANK] = 5
FORM = 14


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse inputs of each text: first entry per row, input numbers and values.

    Words share the first ``BUCKETS`` numbers, weighted by the logarithm of their
    count and scaled to length 1 per text; the ``FORM`` statistics follow.
    """
    count = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    row = np.repeat(np.arange(count), np.diff(rows))
    bucket = (span_hashes(BYTE_VALUES[LOWER_ASCII[data]], starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    pairs, times = np.unique(row * BUCKETS + bucket, return_counts=True)
    row, bucket, weight = pairs // BUCKETS, pairs % BUCKETS, np.log1p(times)
    weight /= np.sqrt(np.bincount(row, weight**2, count))[row]
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(rows), 1)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    kinds = np.bincount(owner * 7 + KINDS[data], minlength=count * 7).reshape(count, 7) / size[:, None]
    lines = np.bincount(owner[data == 10], minlength=count)
    lengths = np.bincount(np.repeat(np.arange(count), np.diff(rows)), (ends - starts) ** 2, count)
    form = np.column_stack([
        np.ones(count), kinds, np.log1p(size) / 10, size / words / 10, np.sqrt(lengths / words) / 10,
        np.bincount(row, minlength=count) / words, lines / words,
        np.bincount(row, times**2, count) / words**2])
    numbers = np.concatenate([bucket, np.tile(np.arange(BUCKETS, BUCKETS + FORM), count)])
    values = np.concatenate([weight, form.ravel()])
    owner = np.concatenate([row, np.repeat(np.arange(count), FORM)])
    order = np.argsort(owner, kind="stable")
    return np.searchsorted(owner[order], np.arange(count)), numbers[order], values[order]


@dataclass
class FactorisationMachine:
    """Weights and vectors of all inputs, and what the last training step left for scaling."""

    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fresh(cls, inputs: int, rank: int, seed: int = 0) -> FactorisationMachine:
        return cls(np.zeros(inputs), np.random.default_rng(seed).normal(0, 0.05, (inputs, rank)))

    def margin(self, first: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row and the sums of its scaled vectors."""
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, first)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), first)
        linear = np.add.reduceat(self.weights[numbers] * values, first)
        return linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def score(self, first: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(first, numbers, values)[0], -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64,
          rate: float = 0.08, decay: float = 1e-4, seed: int = 0) -> FactorisationMachine:
    """Fit on rows of (input numbers, values) by AdaGrad on the log loss."""
    machine = FactorisationMachine.fresh(BUCKETS + FORM, RANK, seed)
    if not len(rows):
        machine.vectors[:] = 0
    rng = np.random.default_rng(seed)
    seen_w, seen_v = np.full(len(machine.weights), 1e-2), np.full(machine.vectors.shape, 1e-2)
    for _ in range(epochs if len(rows) else 0):
        for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
            numbers = np.concatenate([rows[i][0] for i in part])
            values = np.concatenate([rows[i][1] for i in part])
            sizes = np.array([len(rows[i][0]) for i in part])
            first = np.cumsum(sizes) - sizes
            margin, sums = machine.margin(first, numbers, values)
            error = np.repeat((1 / (1 + np.exp(-margin)) - labels[part]) / len(part), sizes) * values
            inputs, place = np.unique(numbers, return_inverse=True)
            step = error[:, None] * (np.repeat(sums, sizes, axis=0) - machine.vectors[numbers] * values[:, None])
            by_w = np.bincount(place, error) + decay * machine.weights[inputs]
            by_v = np.column_stack([np.bincount(place, c) for c in step.T]) + decay * machine.vectors[inputs]
            seen_w[inputs] += by_w**2
            seen_v[inputs] += by_v**2
            machine.weights[inputs] -= rate * by_w / np.sqrt(seen_w[inputs])
            machine.vectors[inputs] -= rate * by_v / np.sqrt(seen_v[inputs])
    return machine


def held_out(key: str) -> F.Column:
    """The quarter of documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Train on up to ``train_rows`` labelled documents outside the held-out quarter.

    The sample (the labels with the smallest hash of their ids) bounds what the driver
    gathers: a few hundred numbers per document.  Without labelled documents, every
    text later scores 0.5.
    """
    chosen = (labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column(1)):
                first, numbers, values = features(data, offsets)
                cuts = pa.array(np.append(first, len(numbers)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start),
                     pa.ListArray.from_arrays(cuts, pa.array(numbers.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(values.astype(np.float32)))],
                    ["doc", "quality", "numbers", "values"])

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(extract, "doc long, quality int, numbers array<int>, values array<float>")
            .toArrow().sort_by("doc"))
    split = lambda name: [x.values.to_numpy(zero_copy_only=False) for x in rows[name]]
    return train(list(zip(split("numbers"), split("values"))), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for every document: the chance of good quality, also for null and empty texts.

    The model has a fixed size (under 3 MB) and is sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        FactorisationMachine(machine.weights.astype(np.float32), machine.vectors.astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     pa.array(model.value.score(*features(data, offsets)).astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Fit on ``labels`` (doc_id, quality), score all of ``docs``, and accept from ``ACCEPT`` on.

    Returns (doc_id, held_out, score, predicted).
    """
    return (score_quality(docs, fit_quality(docs, labels, train_rows))
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the quality score rejects."""
    good = quality_scores(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/labels.parquet"))
