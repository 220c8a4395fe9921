"""Pack tokenized documents into as few sequences of a fixed length as possible.

The histogram of lengths is all that the plan needs.  Patterns of up to three documents
that fill a sequence exactly are fitted to it by non-negative least squares; the rounded
repeat counts pack most documents without a gap, and best fit packs the rest.  Spark
numbers the documents of each length, and their numbers tell their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import text_blocks
from larder.llm.vocabularies import ByteVocabulary, vocabulary_path
from larder.session import stored

CAPACITY = 1024
END_ID = 2
BLOCK_BYTES = 1 << 20


class Group(NamedTuple):
    """``repeats`` sequences with equal contents: (length, how many documents of it) in order."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of these lengths (0: none)."""
    exists = np.zeros(capacity + 1, bool)
    exists[lengths] = exists[0] = True
    exists[capacity] = False
    first = np.flatnonzero(exists)
    a, b = np.meshgrid(first, first, indexing="ij")
    c = capacity - a - b
    fits = (a <= b) & (b <= c)
    fits[fits] = exists[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Repeat counts of the patterns that come closest to the histogram, none negative.

    An active-set method: each round lets in the patterns that would lessen the
    remaining error most, no two with a common length, and drops those whose best
    count is not positive.
    """
    target = histogram.astype(float)
    repeats = best = np.zeros(len(patterns))
    least, active = np.inf, np.zeros(len(patterns), bool)
    for _ in range(rounds):
        error = target - np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(target))
        error[0] = 0
        if np.linalg.norm(error) < least:
            least, best = np.linalg.norm(error), repeats
        gain = np.where(active, 0, error[patterns].sum(axis=1))
        taken, fresh = np.zeros(len(target), bool), []
        for i in np.argsort(-gain, kind="stable")[:4 * len(target)]:
            lengths = patterns[i][patterns[i] > 0]
            if gain[i] > 1e-3 * target.max() and not taken[lengths].any():
                taken[lengths] = True
                fresh.append(i)
        if not fresh:
            break
        active[fresh] = True
        while True:
            chosen = np.flatnonzero(active)
            rows = np.zeros((len(chosen), len(target)))
            np.add.at(rows, (np.arange(len(chosen))[:, None], patterns[chosen]), 1.0)
            rows[:, 0] = 0
            counts = np.linalg.solve(rows @ rows.T + 1e-9 * np.eye(len(chosen)), rows @ target)
            if (counts > 0).all():
                break
            active[chosen[counts <= 0]] = False
        repeats = np.zeros(len(patterns))
        repeats[chosen] = counts
    return best


def rounded(patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, up: float) -> tuple[list, np.ndarray]:
    """Whole repeat counts that the histogram can serve, largest first, and the documents left over."""
    left, groups = histogram.copy(), []
    for i in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        count = min(int(repeats[i] + up), int((left[lengths] // times).min()))
        if count > 0:
            left[lengths] -= count * times
            groups.append(Group(count, tuple(zip(lengths.tolist(), times.tolist()))))
    return groups, left


def best_fit(histogram: np.ndarray, capacity: int) -> list[Group]:
    """Longest documents first, each into the fullest sequence that still takes it."""
    open_groups: dict[int, list[Group]] = {}
    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            space = min((s for s in open_groups if s >= length), default=None)
            if space is None:
                space, held = capacity, Group(count, ())
            else:
                held = open_groups[space].pop()
                if not open_groups[space]:
                    del open_groups[space]
            times = min(space // length, count)
            used = min(held.repeats, count // times)
            count -= used * times
            if held.contents and held.repeats > used:
                open_groups.setdefault(space, []).append(held._replace(repeats=held.repeats - used))
            filled = Group(used, (*held.contents, (length, times)))
            open_groups.setdefault(space - length * times, []).append(filled)
    return [group for groups in open_groups.values() for group in groups]


def packing_plan(histogram: np.ndarray, capacity: int = CAPACITY) -> list[Group]:
    """Groups of sequences that hold every document of the histogram (index: length) once.

    With few documents, rounding can cost more than the patterns save, so the best of
    two roundings and of best fit alone is taken.
    """
    patterns = full_patterns(np.flatnonzero(histogram), capacity)
    plans = [best_fit(histogram, capacity)]
    if len(patterns):
        repeats = fit_repeats(patterns, np.append(histogram[:capacity], 0))
        for up in (0.0, 0.5):
            groups, left = rounded(patterns, repeats, histogram, up)
            plans.append(groups + best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(group.repeats for group in plan))


def places(plan: list[Group]) -> tuple[np.ndarray, ...]:
    """Where the numbered documents of each length go, as sorted arrays.

    (length, first number, documents per sequence, first sequence, offset)
    """
    rows, numbered, sequence = [], {}, 0
    for repeats, contents in plan:
        offset = 0
        for length, times in contents:
            rows.append((length, numbered.get(length, 0), times, sequence, offset))
            numbered[length] = numbered.get(length, 0) + repeats * times
            offset += length * times
        sequence += repeats
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there; all other columns stay.

    Lengths must lie between 1 and ``capacity``.  The rows are stored once in the shared
    folder.  Rows of equal length are numbered in as many buckets as the session has
    shuffle partitions, so a length that most rows share is no burden to one task.
    Only the histogram, at most ``capacity`` rows, comes to the driver.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(pieces.select(F.struct("*").alias("item"), F.col(length).cast("long").alias("size"),
                                F.monotonically_increasing_id().alias("row")))
    rows = rows.withColumn("bucket", F.pmod(F.hash("row"), F.lit(buckets)))
    counts = rows.groupBy("size", "bucket").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in counts.groupBy("size").agg(F.sum("count")).collect():
        if size is None or not 0 < size <= capacity:
            raise ValueError(f"pieces must have 1 to {capacity} tokens, found {size}")
        histogram[size] = count
    sizes, firsts, times, sequences, offsets = places(packing_plan(histogram, capacity))
    starts = (sizes << 50) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy(np.int64)
        at = np.searchsorted(starts, (size.to_numpy(np.int64) << 50) + number, "right") - 1
        turn, spot = np.divmod(number - firsts[at], times[at])
        return pd.DataFrame({"sequence_id": sequences[at] + turn, "offset": offsets[at] + spot * sizes[at]})

    earlier = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("row")) - 1
    return (rows.withColumn("nth", nth).join(before, ["size", "bucket"])
            .withColumn("place", place("size", F.col("before") + F.col("nth")))
            .select(*(f"item.`{name}`" for name in pieces.columns if name not in ("sequence_id", "offset")), "place.*"))


def packed_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The finished sequences (sequence_id, ids) from packed pieces that still carry their ids."""
    inside = F.array_sort(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    joined = F.aggregate(inside, F.lit(b""), lambda left, piece: F.concat(left, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> ByteVocabulary:
    return ByteVocabulary(definition)


def token_pieces(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokens of whole texts, each closed by ``end_id``, in pieces of at most ``capacity`` tokens.

    Returns (key, piece, start, length, ids); ``ids`` holds unsigned little-endian 32-bit
    numbers.  Only longer documents are cut; then all pieces but the first are full.
    A null or empty text is the end token alone; repeated rows are kept.
    """
    with open(vocabulary_path("byte_bpe_50k.json", path), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _vocabulary(definition.value).encode
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                raw, rows, spans, buffers = data.tobytes(), [], [], []
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
                    ids = np.append(encode(raw[a:b].decode()), end_id).astype("<u4")
                    start = 0
                    for piece, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        rows.append(row)
                        spans.append((piece, start, stop - start))
                        buffers.append(ids[start:stop].tobytes())
                        start = stop
                piece, start, length = np.array(spans, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(buffers, pa.binary())], ["doc", "piece", "start", "length", "ids"])

    return (docs.select(F.col(key).cast("long").alias("doc"), text)
            .mapInArrow(run, "doc long, piece int, start long, length long, ids binary").withColumnRenamed("doc", key))


def run_packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its token ids."""
    pieces = token_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
