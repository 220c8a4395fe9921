"""Remove text that is repeated byte for byte anywhere in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts elsewhere,
in the same or another document.  Candidate strings are gathered by anchor, and
strings around one anchor are compared by merging their Burrows-Wheeler orders:
the merged order starts as the plain interleave of all strings and is refined by
the symbols that precede each suffix, so suffixes are placed, never compared or
sorted anew.  Every refinement deepens the known common prefix; positions whose
suffix is already unique leave the merge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.repeat_runs import (LARGEST_GROUP, WHOLE_RUN, CommonRuns, Windows, classes, cut_marked, judged,
                                    keyed, runs_among, split_common, window_starts)

SYMBOL = 4           # bytes placed per refinement


def merge_orders(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group equal strings of ``length`` bytes among those at ``starts`` of ``text``.

    All strings begin in one block at their ends (common prefix 0).  A refinement
    reads the ``SYMBOL`` bytes before each suffix and moves the suffixes, in their
    present order, to the place of those bytes; neighbours stay in one block only
    if symbol and former block agree.  Returns the indexes of the strings that are
    equal to another one, in merged order, and their block numbers.
    """
    item = np.arange(len(starts))
    block = np.zeros(len(starts), np.int64)
    depth = 0
    while depth < length and len(item):
        step = min(SYMBOL, length - depth)
        depth += step
        at = starts[item] + (length - depth)
        symbol = np.zeros(len(item), np.uint64)
        for i in range(step):
            symbol = (symbol << np.uint64(8)) | text[at + i]
        placed = (symbol << np.uint64(32)) | np.arange(len(item), dtype=np.uint64)
        placed.sort()
        order = (placed & np.uint64(0xFFFFFFFF)).astype(np.int64)
        placed >>= np.uint64(32)
        item, block = item[order], block[order]
        edge = np.ones(len(item) + 1, bool)
        edge[1:-1] = (placed[1:] != placed[:-1]) | (block[1:] != block[:-1])
        repeated = ~(edge[1:] & edge[:-1])
        block = np.cumsum(edge[:-1])[repeated]
        item = item[repeated]
    return item, block


def _repeated_once(length: int):
    """Judge for ``repeat_runs.judged``: repeated windows of the runs that occur once."""
    def judge(text: np.ndarray, bounds: np.ndarray, docs: np.ndarray, copies: np.ndarray) -> tuple:
        row, offset = window_starts(np.diff(bounds) - length + 1)
        found, _ = merge_orders(text, bounds[row] + offset, length)
        found = np.sort(found[copies[row[found]] == 1])
        return row[found], offset[found]

    return judge


def _count_repeats(rows: DataFrame) -> DataFrame:
    """The same for groups too large for one task: windows are hashed and counted one by one."""
    often = rows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return rows.where("copies = 1").join(often, ["anchor", "window"])


def repeated_strings(docs: DataFrame, windows: Windows,
                     largest_group: int = LARGEST_GROUP) -> tuple[DataFrame, CommonRuns]:
    """Marks and common runs (see ``repeat_runs``) of all windows that start at two places or more."""
    found = classes(docs, windows)
    common, others = split_common(found.where("copies > 1").select("anchor", "content", "copies"))
    several = (runs_among(docs, windows, others)
               .select("doc", "content", F.lit(0).alias("since"), F.lit(WHOLE_RUN).alias("until")))
    return several.unionByName(judged(docs, found, windows, _repeated_once(windows.length),
                                      _count_repeats, largest_group)), common


def _kept(text: bytes, _, gone: np.ndarray) -> tuple:
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, kept


def _windows(length: int) -> Windows:
    return Windows("byte", length, max(1, length * 8 // 25))


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                          largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    ``key`` must be unique.  Returns (key, n_bytes, n_removed, n_spans, kept): counts
    of UTF-8 bytes, of removed bytes and of maximal removed spans, and the remaining
    bytes, which may begin or end inside a character.  A null text counts as empty;
    texts shorter than ``length`` keep everything; an empty table gives no rows.
    """
    source = keyed(docs, key, text)
    windows = _windows(length)
    return (cut_marked(source, *repeated_strings(source, windows, largest_group), windows, _kept,
                       {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"})
            .withColumnRenamed("doc", key))


def _kept_text(text: bytes, _, gone: np.ndarray) -> tuple:
    return (_kept(text, _, gone)[3].decode("utf-8", "ignore"),)


def drop_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and others) with the repeated strings cut out of ``text``.

    A character that a cut would split goes as a whole; ``n_chars`` is counted anew.
    """
    source = keyed(docs, "doc_id", "text")
    windows = _windows(length)
    kept = cut_marked(source, *repeated_strings(source, windows), windows, _kept_text, {"text": "string"})
    return (docs.drop("text", "n_chars").join(kept.withColumnRenamed("doc", "doc_id"), "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def run_repeated_bytes(spark, source_dir: str) -> DataFrame:
    """Digest of what is left of each document once strings of 200 repeated bytes are removed."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return (remove_repeated_bytes(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
