"""Tell the language of a text with character models, one per language.

Each model is an interpolated Kneser-Ney model over four characters.  The logarithm of
its probability is a sum of weights, one for each gram and each context that the
language has seen.  The weights are a table of any size; texts add them up in as many
passes as the table needs.  A text gets the language with the lowest cross-entropy per
character; a limit learned from training texts marks those that fit no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import text_blocks
from larder.session import stored

ORDER = 4
DISCOUNT = 0.75
WEIGHTS_AT_ONCE = 1 << 22
BIT_STEPS = 4096  # limits are learned in steps of 1/4096 bit, which bounds what is kept per language
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point: itself if a letter (at most 16 bits are kept), else a blank."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, np.minimum(points, 0xFFFF), 32).astype(np.uint64)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed last four characters at each place that counts, and the text it is in.

    Characters are lower-cased, all but letters are blanks, and of several blanks only
    the first counts.  Texts never see each other's characters.
    """
    texts = [text.lower() for text in texts]
    gap = " " * ORDER
    points = _letters()[np.frombuffer((gap + gap.join(texts)).encode("utf-32-le"), np.uint32)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    place = np.repeat(np.cumsum(sizes + ORDER) - sizes, sizes) + (
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    packed = points.copy()
    for back in range(1, ORDER):
        packed[back:] |= points[:-back] << np.uint64(16 * back)
    packed, row = packed[place], np.repeat(np.arange(len(texts)), sizes)
    counts = (packed & np.uint64(0xFFFFFFFF)) != np.uint64(32 << 16 | 32)
    return packed[counts], row[counts]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _last(order: int) -> int:
    """Mask for the last ``order`` characters of a packed gram."""
    return (1 << 16 * order) - 1


@dataclass
class LanguageModels:
    """Weights (part, lang, gram, weight) of all languages, read in ``passes``, and limits in bits.

    Part k weighs the last k characters, part -k those of them before the last one.
    """

    names: list[str]
    weights: DataFrame
    passes: int
    limits: dict[str, float]

    def part(self, number: int) -> dict[int, tuple[np.ndarray, ...]]:
        """One pass's weights, for each part: grams, their first entries, and each entry's language and weight."""
        rows = self.weights.where(F.pmod(F.hash("gram"), F.lit(self.passes)) == number).toArrow()
        parts, gram = rows["part"].to_numpy(), rows["gram"].to_numpy().view(np.uint64)
        lang = pc.index_in(rows["lang"], value_set=pa.array(self.names)).to_numpy()
        weight, tables = rows["weight"].to_numpy(), {}
        for part in np.unique(parts).tolist():
            own = np.flatnonzero(parts == part)
            own = own[np.argsort(gram[own])]
            keys, starts = np.unique(gram[own], return_index=True)
            tables[part] = keys, np.append(starts, len(own)), lang[own], weight[own]
        return tables


def _add_up(tables: dict[int, tuple[np.ndarray, ...]], wanted: np.ndarray, languages: int) -> np.ndarray:
    """Sum of each gram's weights under each language."""
    sums = np.zeros((len(wanted), languages))
    for part, (keys, starts, lang, weight) in tables.items():
        seen = wanted & np.uint64(_last(abs(part)))
        place, known = _find(keys, seen >> np.uint64(16) if part < 0 else seen)
        at = np.flatnonzero(known)
        first, end = starts[place[at]], starts[place[at] + 1]
        size = end - first
        entry = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        sums[np.repeat(at, size), lang[entry]] += weight[entry]
    return sums


def held_out(key: str = "doc_id") -> F.Column:
    """The quarter of documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
    for first, end, data, offsets in text_blocks(batch.column(1)):
        raw = data.tobytes()
        yield first, end, [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and gram, summed up over each batch."""
    for batch in batches:
        kinds = batch.column(0).dictionary_encode()
        codes, names, parts = kinds.indices.to_numpy(), kinds.dictionary.to_pylist(), []
        for first, _, texts in _texts(batch):
            packed, row = grams(texts)
            for code in np.unique(codes[first + row]):
                parts.append((code, *np.unique(packed[codes[first + row] == code], return_counts=True)))
        for code, name in enumerate(names):
            own = [part[1:] for part in parts if part[0] == code]
            if own:
                keys, place = np.unique(np.concatenate([k for k, _ in own]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([c for _, c in own])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])


def _weights(counts: DataFrame) -> DataFrame:
    """The models' weights from all counts (lang, gram, n) of four-character grams."""
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        # A shorter gram counts once for each character seen before it.
        levels.insert(0, levels[0].groupBy("lang", F.col("gram").bitwiseAND(F.lit(_last(order))).alias("gram"))
                      .agg(F.count("*").alias("n")))
    weights, shorter = None, None
    for order, level in enumerate(levels, 1):
        level = level.withColumn("context", F.shiftrightunsigned("gram", 16))
        contexts = level.groupBy("lang", "context").agg(
            (DISCOUNT * F.count("*") / F.sum("n")).alias("rest"), F.sum("n").alias("total"))
        level = level.join(contexts, ["lang", "context"])
        if shorter is None:
            level = level.withColumn("chance", F.lit(1 / 0x10000))
        else:
            level = level.withColumn("end", F.col("gram").bitwiseAND(F.lit(_last(order - 1)))).join(
                shorter, ["lang", "end"])
        rest, own = F.col("rest") * F.col("chance"), (F.col("n") - DISCOUNT) / F.col("total")
        seen = stored(level.select("lang", "gram", (own + rest).alias("chance"), F.log2(1 + own / rest).alias("weight")))
        shorter = seen.select("lang", F.col("gram").alias("end"), "chance")
        both = seen.select(F.lit(order).alias("part"), "lang", "gram", "weight").unionByName(contexts.select(
            F.lit(-order).alias("part"), "lang", F.col("context").alias("gram"), F.log2("rest").alias("weight")))
        weights = both if weights is None else weights.unionByName(both)
    return stored(weights)


def fit_languages(docs: DataFrame, at_once: int = WEIGHTS_AT_ONCE) -> LanguageModels | None:
    """Learn from the texts and non-null ``lang`` of all documents outside the held-out quarter.

    Every gram of every training text is in the models, and every training text counts for
    the limits.  Texts are read once for each
    ``at_once`` weights, which bounds what the driver and the tasks hold.  Returns None
    if there is nothing to learn from.
    """
    train = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    weights = _weights(stored(train.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
                              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))))
    names = sorted(r["lang"] for r in weights.where("part = -1").select("lang").collect())
    if not names:
        return None
    fitted = LanguageModels(names, weights, -(-weights.count() // at_once), {})
    texts = languages(train, fitted).where(F.col("bits").isNotNull()).groupBy(
        "lang", (F.ceil(F.col("bits") * BIT_STEPS) / BIT_STEPS).alias("bits")).agg(F.count("*").alias("n"))
    fitted.limits = {r["lang"]: r["bits"] for r in texts.groupBy("lang").agg(
        F.percentile("bits", F.lit(0.995), F.col("n")).alias("bits")).collect()}
    return fitted


def _sums(tables, languages: int):
    """Each text's number of characters that count and its sum of weights under each language."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in _texts(batch):
                packed, row = grams(texts)
                kinds, back = np.unique(packed, return_inverse=True)
                logs = _add_up(tables.value, kinds, languages)
                sums = np.stack([np.bincount(row, column[back], len(texts)) for column in logs.T], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.bincount(row, minlength=len(texts))),
                     pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * languages, sums.ravel())],
                    ["doc_id", "n", "sums"])

    return add


def languages(docs: DataFrame, fitted: LanguageModels | None) -> DataFrame:
    """(doc_id, lang, score, bits, accepted) for every document; ``doc_id`` must be unique.

    ``lang`` is the language with the lowest cross-entropy, ``bits``; ``score`` is its
    share against the others, as if the text had 32 characters.  ``accepted`` is false
    for texts that fit their language worse than nearly all of its training texts.
    Null texts and texts without letters are ``und`` with score 0.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if fitted is None:
        return source.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                             F.lit(None).cast("double").alias("bits"), F.lit(False).alias("accepted"))
    found = None
    for number in range(fitted.passes):
        tables = docs.sparkSession.sparkContext.broadcast(fitted.part(number))
        sums = source.mapInArrow(_sums(tables, len(fitted.names)), "doc_id long, n long, sums array<double>")
        found = sums if found is None else found.unionByName(sums)
    if fitted.passes > 1:
        found = found.groupBy("doc_id").agg(F.max("n").alias("n"), F.collect_list("sums").alias("parts")).select(
            "doc_id", "n", F.reduce("parts", F.array_repeat(F.lit(0.0), len(fitted.names)),
                                    lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("sums"))
    some, best = F.col("n") > 0, F.array_max("sums")
    # A character that no language has seen has a chance of one in 65,536.
    bits = F.when(some, 16 - best / F.col("n"))
    others = F.reduce("sums", F.lit(0.0), lambda a, b: a + F.pow(F.lit(2.0), 32 * (b - best) / F.col("n")))
    names = F.array(*map(F.lit, fitted.names))
    lang = F.when(some, F.element_at(names, F.array_position("sums", best).cast("int"))).otherwise(UNKNOWN)
    limits = F.array(*[F.lit(float(fitted.limits.get(name, np.inf))) for name in fitted.names])
    limit = F.element_at(limits, F.array_position("sums", best).cast("int"))
    return found.select("doc_id", lang.alias("lang"), F.when(some, 1 / others).otherwise(0.0).alias("score"),
                        bits.alias("bits"), (some & (bits <= limit)).alias("accepted"))


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return languages(docs, fit_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")
