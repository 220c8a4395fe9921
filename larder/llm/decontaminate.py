"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, other
words are lower-cased without punctuation.  Windows of template words are matched by
hash join, and a match counts only if the placeholders are filled consistently: where
the question repeats a value, the document must repeat one too.
Windows with too few words of their own for a template are matched as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import (BYTE_VALUES, lower_latin, span_hashes, text_blocks, window_hashes,
                                    word_spans)

WINDOW = 13
# Word pairs in sequence that a document must share with questions before it is dropped: one question
# of eight words has them, shorter ones only together.
EVIDENCE = 7
KEYS_AT_ONCE = 1 << 22
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter "
         "liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees").split()

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
IS_DIGIT, IS_CAPITAL, IS_SMALL, ENDS_SENTENCE, IS_MARK = (np.zeros(256, bool) for _ in range(5))
IS_DIGIT[48:58] = IS_CAPITAL[65:91] = IS_SMALL[97:123] = True
ENDS_SENTENCE[[ord(c) for c in ".!?:"]] = True
IS_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
# First byte of a two-byte capital, and the range of its second byte: accented Latin, Greek, Cyrillic.
CAPITAL_RANGES = [(0xC3, 0x80, 0x9E), (0xCE, 0x86, 0xAB), (0xD0, 0x80, 0xAF)]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(BYTE_VALUES[lower_latin(data)], starts, ends)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(_hashes(data, *word_spans(data, np.array([0, len(data)]))[:2]))


UNIT_HASHES = _unit_hashes()


def _marks(data: np.ndarray) -> np.ndarray:
    """Bytes of punctuation: ASCII marks, and dashes, quotation marks and dots from U+2010 to U+2027."""
    marks = IS_MARK[data]
    wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] >= 0x90) & (data[2:] <= 0xA7))
    for i in range(3):
        marks[wide + i] = True
    return marks


def _capitalised(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words that begin with a capital and go on with another kind of letter."""
    padded = np.append(data, [32, 32, 32, 32])
    def capital(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one, two = padded[at], padded[at + 1]
        wide = np.zeros(len(at), bool)
        for lead, low, high in CAPITAL_RANGES:
            wide |= (one == lead) & (two >= low) & (two <= high)
        return IS_CAPITAL[one] | wide, wide

    first, wide = capital(starts)
    second = starts + 1 + wide
    small = (IS_SMALL[padded[second]] | (padded[second] >= 0xC3)) & ~capital(second)[0]
    return first & small & (second < ends)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the words as written (as hashes), and each row's first word.

    Words made of punctuation alone are left out.  A word with a digit is a number; a
    word with a capital and then a small letter is a name unless it opens a sentence; a
    word from the list of units is a unit right after a number.
    """
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), rows
    opens = np.ones(len(starts), bool)
    opens[1:] = ENDS_SENTENCE[data[ends[:-1] - 1]]
    opens[rows[:-1][rows[:-1] < len(starts)]] = True
    marks = _marks(data)
    letters = np.concatenate([[0], np.cumsum(~marks)])
    digits = np.concatenate([[0], np.cumsum(IS_DIGIT[data])])
    plain = data[~marks]
    a, b = letters[starts], letters[ends]
    real = b > a
    written = _hashes(plain, a[real], b[real])
    rows = np.concatenate([[0], np.cumsum(real)])[rows]
    number = (digits[ends] > digits[starts])[real]
    counted = np.append(False, number[:-1])[:len(number)]
    counted[rows[:-1][rows[:-1] < len(number)]] = False
    place = np.minimum(np.searchsorted(UNIT_HASHES, written), len(UNIT_HASHES) - 1)
    template = np.where((UNIT_HASHES[place] == written) & counted, UNIT, written)
    template[_capitalised(plain, a[real], b[real]) & ~opens[real]] = NAME
    template[number] = NUMBER
    return template, written, rows


def _filling(template: np.ndarray, written: np.ndarray) -> list[int]:
    """For each placeholder of a window, the first one with the same value: 0, 1, 0 if the third repeats the first."""
    values = written[template <= UNIT].tolist()
    return [values.index(v) for v in values]


def _window_keys(template: np.ndarray, written: np.ndarray, length: int) -> Iterator[tuple]:
    """(place, exact, key, filling) of each window of a question; a shorter question is one window.

    A template needs as many words as half of a full window.  Windows with fewer are
    matched by the words as written, and so is every question shorter than a window.
    """
    size = min(length, len(template))
    if not size:
        return
    windows = [(j, template[j:j + size]) for j in range(len(template) - size + 1)]
    if size == length:
        # Inside a document the question's first word may not open a sentence.
        windows.append((0, np.concatenate([[NAME], template[1:size]])))
    for j, own in windows:
        words = written[j:j + size]
        typed = 2 * np.count_nonzero(own > UNIT) >= length
        if typed:
            yield j, False, int(window_hashes(own, size).view(np.int64)[0]), _filling(own, words)
        if not typed or size < length:
            yield j, True, int(window_hashes(words, size).view(np.int64)[0]), []


def _question_windows(length: int):
    """The keys of all windows of each question."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, end, data, offsets in text_blocks(batch.column(1)):
                template, written, rows = templates(data, offsets)
                for i in range(end - first):
                    own = slice(rows[i], rows[i + 1])
                    item, size = batch.column(0)[first + i].as_py(), min(length, rows[i + 1] - rows[i])
                    out += [(item, size, *key) for key in _window_keys(template[own], written[own], length)]
            names = ["item", "size", "place", "exact", "key", "filling"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], pa.schema(
                [("item", pa.int64()), ("size", pa.int32()), ("place", pa.int32()), ("exact", pa.bool_()),
                 ("key", pa.int64()), ("filling", pa.list_(pa.int32()))]))

    return cut


def _matching_windows(keys):
    """Document windows whose hash is among ``keys`` (broadcast: (size, exact) -> sorted hashes)."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_blocks(batch.column(1)):
                template, written, rows = templates(data, offsets)
                for (size, exact), wanted in keys.value.items():
                    found = window_hashes(written if exact else template, size).view(np.int64)
                    place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                    at = np.flatnonzero(wanted[place] == found)
                    row = np.searchsorted(rows, at, "right") - 1
                    inside = at + size <= rows[row + 1]
                    at, row = at[inside], row[inside]
                    fillings = [[] if exact else _filling(template[i:i + size], written[i:i + size]) for i in at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first + row]), pa.array(np.full(len(at), size, np.int32)),
                         pa.array(np.full(len(at), exact)), pa.array(found[at]), pa.array(fillings, pa.list_(pa.int32()))],
                        ["doc", "size", "exact", "key", "filled"])

    return match


def _matches(docs: DataFrame, questions: DataFrame, key: str, text: str, keys_at_once: int) -> DataFrame:
    """The question windows found in each document, as rows of ``questions`` with the document's key."""
    keys = questions.select("size", "exact", "key").distinct()
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    blocks = -(-keys.count() // keys_at_once) or 1
    hits = None
    for block in range(blocks):
        part = keys.where(F.pmod(F.hash("key"), F.lit(blocks)) == block).toPandas()
        wanted = {(int(size), bool(exact)): np.sort(group["key"].to_numpy())
                  for (size, exact), group in part.groupby(["size", "exact"])}
        found = source.mapInArrow(_matching_windows(docs.sparkSession.sparkContext.broadcast(wanted)),
                                  "doc long, size int, exact boolean, key long, filled array<int>")
        hits = found if hits is None else hits.unionByName(found)
    filled = F.col("filled")
    consistent = F.transform("filling", lambda first, i: F.get(filled, first) == F.get(filled, i))
    return hits.distinct().join(questions, ["size", "exact", "key"]).where(F.forall(consistent, lambda same: same))


def _questions(benchmark: DataFrame, length: int) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long").alias("item"), "text").mapInArrow(
        _question_windows(length), "item long, size int, place int, exact boolean, key long, filling array<int>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    length: int = WINDOW, keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """Documents that share a window with a benchmark question, as a template or as written.

    ``benchmark`` has (item_id, text).  Returns one row per document and question:
    (key, item_id, matched, windows), the question's windows found and all it has.
    Windows made mostly of numbers, names and units match only as written, without
    regard to case and punctuation.  A question shorter than a window has to be found
    whole; very short ones occur by chance, see ``drop_leaks``.  Null and empty texts
    match nothing, repeated questions count once per id, and without questions or
    documents there are no rows.  Window hashes of the benchmark are broadcast in
    blocks of at most ``keys_at_once``; a larger benchmark takes one pass per block.
    """
    questions = _questions(benchmark, length)
    totals = questions.groupBy("item").agg(F.countDistinct("place").alias("windows"))
    return (_matches(docs, questions, key, text, keys_at_once).groupBy("doc", "item")
            .agg(F.countDistinct("place").alias("matched")).join(totals, "item")
            .select(F.col("doc").alias(key), F.col("item").alias("item_id"), "matched", "windows"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question.

    One question of eight words or more is enough.  Shorter ones count together, each
    text once and by its pairs of neighbouring words, so that "Who wrote Hamlet?" alone
    drops no document but a list of such questions is dropped.
    """
    found = _matches(docs, _questions(benchmark, WINDOW), "doc_id", "text", KEYS_AT_ONCE)
    # The template of a question this short is the text as written and must not count twice.
    found = found.where(F.col("exact") | (F.col("size") > EVIDENCE)).select("doc", "size", "key").distinct()
    leaks = found.groupBy("doc").agg(F.sum(F.col("size") - 1).alias("pairs")).where(F.col("pairs") >= EVIDENCE)
    return docs.join(leaks.select(F.col("doc").alias("doc_id")), "doc_id", "left_anti")


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold questions of the benchmark, with the share of windows found."""
    return benchmark_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"),
                           spark.read.parquet(f"{source_dir}/benchmark.parquet"))
