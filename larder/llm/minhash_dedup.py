"""Group near-duplicate documents with circulant MinHash and exact verification.

A document is its set of distinct 5-word shingles.  Two permutations make all
signature coordinates: the first spreads the shingles over a circle, the second
ranks its points, and coordinate k is the smallest rank after turning the second by
k places.  So each shingle reads one contiguous stretch of a table.  Documents that
agree on a whole band of coordinates are candidates; every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import (BYTE_VALUES, LOWER_ASCII, mix, span_hashes, text_blocks, window_hashes,
                                    word_spans)
from larder.operators.components import components
from larder.session import stored

WORDS = 5
# 44 bands of 4 coordinates: a pair of similarity 0.75 shares no band once in 18 million.
BANDS, ROWS = 44, 4
CIRCLE = 1 << 20
# Of all coordinates one byte is kept for estimates; a similarity of 0.75 is taken for less than
# PROMISING once in five million pairs.
WIDTH, PROMISING = 24 * BANDS, 0.68
CROWD = 16
BLOCK_ROWS = 2_048


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; no words give an empty set."""
    for first, end, data, offsets in text_blocks(texts):
        data = LOWER_ASCII[data]
        begins, ends, rows = word_spans(data, offsets)
        words = span_hashes(BYTE_VALUES[data], begins, ends)
        shingles = window_hashes(words, WORDS)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(shingles[a:b - WORDS + 1])
            else:
                yield span_hashes(words[a:b], np.zeros(1, int), np.full(1, b - a)) if b > a else words[:0]


@cache
def _circle() -> np.ndarray:
    """Ranks of the circle's points, repeated past the end so that turning it needs no wrap."""
    ranks = np.random.default_rng(7).permutation(CIRCLE).astype(np.uint32)
    ring = np.concatenate([ranks, ranks[:WIDTH]])
    return np.lib.stride_tricks.sliding_window_view(ring, WIDTH)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set: the smallest rank for each turn of the circle."""
    points = (mix(shingles) & np.uint64(CIRCLE - 1)).astype(np.int64)
    parts = [_circle()[points[i:i + 2048]].min(axis=0) for i in range(0, len(points), 2048)]
    return np.minimum.reduce(parts)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64))[:, None]
    salt = mix(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        sizes, sums, bands, faces = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sums.append((int(shingles.sum()), int(np.bitwise_xor.reduce(mix(shingles)))))
            if not len(shingles):
                bands.append(np.zeros(0, np.int64))
                faces.append(b"")
                continue
            ranks = signature(shingles)
            faces.append(ranks.astype(np.uint8).tobytes())
            # A band takes coordinates that lie far apart on the circle.
            spread = ranks[:ROWS * BANDS].astype(np.uint64).reshape(ROWS, BANDS)
            bands.append(mix((spread * factors).sum(axis=0) + salt).view(np.int64))
        total = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(total[:, 0]), pa.array(total[:, 1]),
             pa.array(bands, pa.list_(pa.int64())), pa.array(faces, pa.binary())],
            ["doc", "n_shingles", "sum", "xor", "bands", "face"])


def _alike(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarities: the share of coordinates on which two signatures agree."""
    return np.concatenate([(part[:, None] == others).mean(axis=2, dtype=np.float32)
                           for part in np.array_split(rows, -(-len(rows) // 16))])


def _stars(table: pa.Table) -> pa.Table:
    """Pairs (centre, document): each document with a central one that it seems to be linked with."""
    docs = table["doc"].to_numpy()
    faces = np.stack([np.frombuffer(f, np.uint8) for f in table["face"].to_pylist()])
    alike = _alike(faces, faces) >= 0.78
    free, pairs = np.ones(len(docs), bool), []
    while free.any():
        centre = np.argmax((alike & free).sum(axis=1) * free)
        near = np.flatnonzero(alike[centre] & free)
        free[near] = free[centre] = False
        pairs += [(docs[centre], docs[i]) for i in near if i != centre]
    return _pair_table(pairs)


def _rivals(table: pa.Table, nearest: bool = False) -> pa.Table:
    """Promising pairs of a crowded band whose documents are still in different groups.

    With ``nearest``, each document outside the largest group has only its best partner.
    """
    docs, groups = table["doc"].to_numpy(), table["group"].to_numpy()
    faces = np.stack([np.frombuffer(f, np.uint8) for f in table["face"].to_pylist()])
    names, sizes = np.unique(groups, return_counts=True)
    minor = np.flatnonzero(groups != names[sizes.argmax()])
    if not len(minor):
        return _pair_table([])
    alike = _alike(faces[minor], faces) * (groups[minor][:, None] != groups)
    if nearest:
        best = alike.argmax(axis=1)
        one = np.flatnonzero(alike[np.arange(len(minor)), best] >= PROMISING)
        return _pair_table({(min(a, b), max(a, b)) for a, b in zip(
            docs[minor[one]].tolist(), docs[best[one]].tolist())})
    one, two = np.nonzero(alike >= PROMISING)
    one, found = minor[one], []
    bands = np.stack(table["bands"].to_numpy())
    for part in np.array_split(np.arange(len(one)), len(one) // 65_536 + 1):
        # A pair is listed by the first band that it shares.
        first = part[(bands[one[part]] == bands[two[part]]).argmax(axis=1) == table["place"][0].as_py()]
        found += zip(docs[one[first]].tolist(), docs[two[first]].tolist())
    return _pair_table({(min(pair), max(pair)) for pair in found})


def _pair_table(pairs) -> pa.Table:
    pairs = np.array(list(pairs), np.int64).reshape(-1, 2)
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["left", "right"])


def _confirm(least: int) -> callable:
    """Keep the pairs whose sets have 100 * intersection >= least * union."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * both >= least * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).filter(pa.array(good, pa.bool_())) for c in range(2)], ["left", "right"])

    return check


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Give every document the smallest document it is linked with, over any number of links.

    Two documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; words are lower-cased (A to Z) runs of non-blank
    characters, and a text of fewer than five words is one shingle.  ``key`` must be
    unique.  Returns (key, n_shingles, component_id, kept): the set's size, the
    smallest key reachable, and whether that is the document itself.  Null texts and
    texts without words have no shingles and no links.  ``percent`` must be 75 or
    more; at 75 a link is missed with a chance below one in four million.

    Equal sets are joined first, so large groups of copies act as one document.  Then
    each document is compared with one other of its bands.  What is left are pairs
    from different groups: small bands list them all, crowded ones compare signatures
    in blocks and list the promising ones.
    """
    if percent < 75:
        raise ValueError("the bands are made for similarities of 75 percent or more")
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = stored(source.mapInArrow(
        _sketch, "doc long, n_shingles long, sum long, xor long, bands array<long>, face binary"))
    same = ["n_shingles", "sum", "xor"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("head"))
    heads = sketches.join(classes.select(F.col("head").alias("doc")), "doc", "left_semi")
    banded = heads.select("doc", "n_shingles", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"))
    texts = stored(source.join(members.select("doc").distinct(), "doc"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.toDF("left", "a"), "left").join(texts.toDF("right", "b"), "right")
                .select("left", "right", "a", "b").mapInArrow(_confirm(percent), "left long, right long"))

    few, many = members.where(F.col("n") <= CROWD), members.where(F.col("n") > CROWD)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    crowds = stored(many.withColumn("block", F.pmod(F.xxhash64("doc"), blocks)).withColumn("blocks", blocks)
                    .join(heads.select("doc", "face", "bands"), "doc")
                    .select("band", "place", "block", "blocks", "doc", "face", "bands"))
    stars = crowds.select("band", "block", "doc", "face").groupBy("band", "block").applyInArrow(
        _stars, "left long, right long")
    tried = stored(
        few.where("doc > first").select(F.col("first").alias("left"), F.col("doc").alias("right"))
        .unionByName(stars).groupBy("left", "right").agg(F.count("*").alias("n"))
        .groupBy("right").agg(F.max_by("left", F.struct("n", -F.col("left"))).alias("left"))
        .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")))
    links = stored(confirmed(tried))
    groups = _groups(links, rounds=2)
    # Each two blocks of a band meet once; a band of one block meets itself.
    met = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block")),
        lambda b: F.concat_ws("-", F.least(b, "block"), F.greatest(b, "block"))))
    meetings = crowds.select("band", "place", F.explode(met).alias("meeting"), "doc", "face", "bands")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))

    def rivals(nearest: bool) -> DataFrame:
        return (grouped(meetings.drop("bands") if nearest else meetings).groupBy("band", "meeting")
                .applyInArrow(lambda table: _rivals(table, nearest), "left long, right long"))

    links = stored(links.unionByName(confirmed(rivals(nearest=True).distinct())))
    groups = _groups(links)
    rest = grouped(few.select("band", "doc", "n_shingles"))
    rest = rest.select("doc", "band", "n_shingles", "group")
    one, other = rest.toDF("left", "band", "n", "g"), rest.toDF("right", "band", "m", "h")
    pairs = (one.join(other, "band")
             .where((F.col("left") < F.col("right")) & (F.col("g") != F.col("h"))
                    & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))).select("left", "right"))
    pairs = pairs.unionByName(rivals(nearest=False)).distinct().join(tried, ["left", "right"], "left_anti")
    groups = _groups(links.unionByName(confirmed(pairs)))
    named = (classes.join(groups.withColumnRenamed("doc", "head"), "head", "left")
             .select(*same, F.coalesce("group", "head").alias("group")))
    component = F.coalesce("group", "doc")
    return (sketches.drop("bands", "face").join(named, same, "left")
            .select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
                    (component == F.col("doc")).alias("kept")))


def _groups(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """(doc, group) for every document with a link; after few rounds a group may still be in parts."""
    ends = links.select(F.col("right").alias("node"), F.col("left").alias("via")).unionByName(
        links.select(F.col("left").alias("node"), F.col("left").alias("via")))
    return components(ends, "node", "via", rounds).toDF("doc", "group")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.75."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
