"""Align the tokens of two vocabularies over the same texts and count which ids meet.

Both encodings of a text spell the same bytes, so their token ends cut these into
segments: each segment is one link, a pair of overlapping tokens.  The first pass finds the
distinct pairs of ids.  A minimal perfect hash gives each pair its own place in a dense
vector; tasks count links in such vectors, which are summed in a tree.  A second
pass aligns the documents again and looks the counts up.  The hash also answers for
pairs it has never seen, so the key at each place is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import mix, text_blocks
from larder.llm.vector_sums import VECTORS, tree_sum, vector_batch
from larder.llm.vocabularies import ByteVocabulary, PieceVocabulary, vocabulary_path
from larder.session import stored

PART_PAIRS = 1 << 21
SLICE = 1 << 16
BLOCK_BYTES = 1 << 18
KNOWN_PAIRS = 1 << 20


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 without storing them.

    Each level hashes the keys that are left into twice as many bits and keeps those
    that are alone on their bit; a key's number is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels, first = [], 0
        while len(keys):
            width = -(-2 * len(keys) // 64) * 64
            at = self._bit(keys, len(self.levels), width)
            alone = np.bincount(at, minlength=width) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = first + np.cumsum(np.append(0, np.bitwise_count(words)[:-1]), dtype=np.int64)
            self.levels.append((width, words, ranks))
            first += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mix(keys + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(width)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; an unknown key gets that of some other key, or -1."""
        out, open_keys = np.full(len(keys), -1), np.arange(len(keys))
        for level, (width, words, ranks) in enumerate(self.levels):
            at = self._bit(keys[open_keys], level, width)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
            out[open_keys[hit]] = ranks[at[hit] >> 6] + below
            open_keys = open_keys[~hit]
            if not len(open_keys):
                break
        return out


class PairCounts(NamedTuple):
    """Counts of distinct pairs by the number that the perfect hash gives them."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs are known, and their numbers."""
        at = self.number(pairs) if len(self.keys) else np.full(len(pairs), -1)
        known = at >= 0
        known[known] = self.keys[at[known]] == pairs[known]
        return known, at[known]


class Cuts(NamedTuple):
    """Links of a run of tokens: which tokens they join, and the token ends that both sides share."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Cuts:
    """Links between two lists of tokens over the same bytes, given the tokens' end bytes."""
    marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] += 2
    cuts = np.flatnonzero(marks)
    marks = marks[cuts]
    before = lambda side: np.cumsum(side) - side  # tokens that end earlier
    return Cuts(before((marks & 1).astype(np.int64)), before((marks >> 1).astype(np.int64)), marks == 3)


def _spread(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, and where each row's ids end."""
    width = np.dtype(kind).itemsize
    blocks = list(text_blocks(column, 1 << 62))
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, _, data, offsets = blocks[0]
    return data.view(kind).astype(np.int64), offsets[1:] // width


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about 65,000 tokens, so that working arrays stay small."""
    for batch in batches:
        for first, end, _, _ in text_blocks(batch.column("a"), BLOCK_BYTES):
            yield batch.slice(first, end - first)


def _pairs(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of each link of a batch (a, b) as one number, and where each row's links end."""
    (a, rows_a), (b, rows_b) = _spread(batch.column("a"), "<u4"), _spread(batch.column("b"), "<u4")
    if not len(a):
        return np.zeros(0, np.uint64), np.zeros(len(batch), np.int64)
    cuts = align(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
    pairs = (b[cuts.b] << 32 | a[cuts.a]).astype(np.uint64)
    return pairs, np.searchsorted(cuts.a, rows_a)


def _digests(a: np.ndarray, b: np.ndarray, cuts: Cuts, rows_a: np.ndarray, rows_b: np.ndarray,
             decimals: pa.Array) -> list[str]:
    """SHA-256 of each row's groups: ``a1,a2|b1;a3|b2,b3``, empty for rows without tokens.

    ``decimals`` holds each id followed by a comma, then by a bar, then by a semicolon.
    """
    ids = len(decimals) // 3
    last_a, last_b = cuts.a[cuts.shared], cuts.b[cuts.shared]
    code_a, code_b = a.copy(), b.copy()
    code_a[last_a] += ids
    code_b[last_b] += 2 * ids
    # Tokens of b stand behind all tokens of a in their own group, those of a behind all earlier groups.
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = code_a
    codes[np.arange(len(b)) + last_a[group_b] + 1] = code_b
    text = decimals.take(pa.array(codes))
    offsets, data = np.frombuffer(text.buffers()[1], np.int64), memoryview(text.buffers()[2] or b"")
    ends = offsets[rows_a + rows_b]
    return [hashlib.sha256(data[start:end - 1]).hexdigest() if end > start else ""
            for start, end in zip(np.append(0, ends[:-1]), ends)]


def _joined(words: pa.Array, ids: np.ndarray) -> bytes:
    """The words with these numbers, one after another."""
    _, offsets, data = words.take(pa.array(ids)).buffers()
    return bytes(memoryview(data)[:np.frombuffer(offsets, np.int64)[len(ids)]])


class Aligner:
    """Two vocabularies whose encodings of a text are compared byte by byte."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = ByteVocabulary(definition, special=False), PieceVocabulary(model)
        ids = max(len(self.a.token_bytes), len(self.b.token_bytes))
        self.decimals = pa.array([f"{i}{end}" for end in ",|;" for i in range(ids)], pa.large_string())
        self.spelled = [pa.array(side.token_bytes, pa.large_binary()) for side in (self.a, self.b)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both encodings of a blank and the text; none if the text is empty or not kept in full."""
        none = np.zeros(0, np.uint32)
        if not text:
            return none, none
        whole = " " + text
        sides = self.a.encode(whole), self.b.encode(text)
        for ids, spelled in zip(sides, self.spelled):
            if _joined(spelled, ids) != whole.encode():
                return none, none
        return sides


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def token_sizes(definition: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each token of both vocabularies."""
    aligner = _aligner(definition, model)
    return tuple(np.array(list(map(len, side.token_bytes))) for side in (aligner.a, aligner.b))


def aligned_tokens(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both encodings of every text (doc, n_a, n_b, n_groups, n_links, groups_sha256, a, b).

    ``a`` and ``b`` hold the ids as unsigned little-endian 32-bit numbers.
    """
    files = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        sizes = token_sizes(*files.value)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                raw = data.tobytes()
                sides = list(zip(*(aligner.encode(raw[x:y].decode()) for x, y in zip(offsets[:-1], offsets[1:]))))
                a, b = (np.concatenate(side).astype(np.int64) for side in sides)
                rows_a, rows_b = (np.cumsum([len(ids) for ids in side]) for side in sides)
                cuts = align(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
                per_row = lambda ends: pa.array(np.diff(ends, prepend=0))
                links = np.searchsorted(cuts.a, rows_a)
                groups = np.append(0, np.cumsum(cuts.shared))[links]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *map(per_row, (rows_a, rows_b, groups, links)),
                     pa.array(_digests(a, b, cuts, rows_a, rows_b, aligner.decimals)),
                     *(pa.array([ids.astype("<u4").tobytes() for ids in side], pa.binary()) for side in sides)],
                    ["doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b"])

    return docs.select(F.col(key).cast("long").alias("doc"), text).mapInArrow(
        run, "doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary")


def _distinct(sizes: tuple[np.ndarray, np.ndarray]) -> Callable:
    """The distinct pairs of a task's links, sent on whenever too many have gathered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in _blocks(batches):
            known = np.union1d(known, _pairs(batch, sizes)[0])
            if len(known) > KNOWN_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64))], ["pair"])
                known = known[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64))], ["pair"])

    return run


def _parts(per_id: dict[int, int], limit: int) -> list[tuple[int, int]]:
    """Ranges of second ids that have at most ``limit`` distinct pairs together (or one id)."""
    out, first, held = [], 0, 0
    for i in sorted(per_id):
        if held and held + per_id[i] > limit:
            out.append((first, i))
            first, held = i, 0
        held += per_id[i]
    return [*out, (first, 1 << 31)] if held else out


def _counted(tokens: DataFrame, keys: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> PairCounts:
    """Count the links of the given distinct pairs over all rows."""
    number = PerfectHash(keys)
    placed = np.empty_like(keys)
    placed[number(keys)] = keys
    empty = np.zeros(0, np.int64)
    lookup = tokens.sparkSession.sparkContext.broadcast(PairCounts(number, placed, empty, empty))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lookup.value.keys))
        for batch in _blocks(batches):
            counts += np.bincount(lookup.value.find(_pairs(batch, sizes)[0])[1], minlength=len(counts))
        for slot in range(0, len(counts), SLICE):
            yield vector_batch([(slot, counts[slot:slot + SLICE])])

    counts = np.zeros(len(keys), np.int64)
    for row in tree_sum(tokens.select("a", "b").mapInArrow(run, VECTORS)).toLocalIterator():
        counts[row["slot"]:row["slot"] + len(row["sums"])] = row["sums"]
    lookup.unpersist()
    second = (placed >> np.uint64(32)).astype(np.int64)
    highest = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return PairCounts(number, placed, counts, counts == highest[second])


def _looked_up(tokens: DataFrame, pairs: PairCounts, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per row: links whose pair is the most frequent one of its second id, and the sum of all links' counts."""
    table = tokens.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            links, ends = _pairs(batch, sizes)
            known, at = table.value.find(links)
            totals = np.zeros((2, len(links) + 1), np.int64)
            totals[0, 1:][known], totals[1, 1:][known] = table.value.best[at], table.value.counts[at]
            best, count = np.diff(np.cumsum(totals, axis=1)[:, ends], prepend=0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best), pa.array(count)],
                                             ["row", "n_best", "count_sum"])

    found = stored(tokens.select("row", "a", "b").mapInArrow(run, "row long, n_best long, count_sum long"))
    table.unpersist()
    return found


def token_links(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, key: str = "doc_id",
                text: str = "text", part_pairs: int = PART_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies overlap in every text.

    Returns (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).  Groups
    are the shortest stretches that both encodings cut at the same bytes; a link is a pair
    of overlapping tokens; its count tells how many links of the whole corpus join the same
    ids.  ``n_best`` counts links that join a piece to the byte-level token it meets most
    often, ties included.  Null and empty texts, and those that the piece vocabulary doesn't
    keep byte for byte, have no tokens: zeros and an empty digest.  Repeated rows count.

    The encodings are stored once in the shared folder.  Counts are held for at most
    ``part_pairs`` distinct pairs at a time; a corpus with more costs two further readings
    of the stored ids for each part.
    """
    with open(vocabulary_path("byte_bpe_50k.json", byte_path), encoding="utf-8") as file:
        definition = file.read()
    with open(vocabulary_path("piece_bpe_32k.model", piece_path), "rb") as file:
        model = file.read()
    sizes = token_sizes(definition, model)
    tokens = stored(aligned_tokens(docs, definition, model, key, text)
                    .withColumn("row", F.monotonically_increasing_id()))
    pairs = stored(tokens.select("a", "b").mapInArrow(_distinct(sizes), "pair long").distinct())
    second = F.shiftright("pair", 32)
    per_id = {row["id"]: row["count"] for row in pairs.groupBy(second.alias("id")).count().collect()}
    found = tokens.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for first, end in _parts(per_id, part_pairs):
        keys = pairs.where((second >= first) & (second < end)).toArrow()["pair"].to_numpy().astype(np.uint64)
        found = found.unionByName(_looked_up(tokens, _counted(tokens, np.sort(keys), sizes), sizes))
    totals = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (tokens.drop("a", "b").join(totals, "row")
            .select(F.col("doc").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def run_token_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overlap of both vocabularies' tokens in every document."""
    return token_links(spark.read.parquet(f"{source_dir}/documents.parquet"))
