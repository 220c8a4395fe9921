"""Remove word sequences that an earlier document already has.

A word goes if a window of ``length`` words that covers it also starts in a document
with a smaller id.  Windows are found level by level: short windows first, and only
those that two documents share are extended to twice the length, until the asked
length is reached or none is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.repeat_runs import (LARGEST_GROUP, WHOLE_RUN, CommonRuns, Windows, classes, cut_marked, judged,
                                    keyed, runs_among, split_common, window_starts)
from larder.llm.text_arrays import BYTE_VALUES, span_hashes, window_hashes, word_spans


def shared_windows(values: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int,
                   first: int) -> np.ndarray:
    """Indexes of the windows of ``length`` words that also start in a smaller document.

    ``values`` are word hashes, ``starts`` and ``docs`` the first word and the document
    of each window.  Levels run from ``first`` words over twice as many to ``length``.
    """
    alive, size = np.arange(len(starts)), first
    hashes = window_hashes(values, first)
    while True:
        key = hashes[starts[alive]]
        order = np.lexsort((docs[alive], key))
        key, owner, alive = key[order], docs[alive][order], alive[order]
        edge = np.ones(len(key) + 1, bool)
        edge[1:-1] = key[1:] != key[:-1]
        group = np.cumsum(edge[:-1]) - 1
        heads = np.flatnonzero(edge)
        smallest, largest = owner[heads[:-1]], owner[heads[1:] - 1]
        if size == length or not len(alive):
            return np.sort(alive[owner > smallest[group]])
        alive = np.sort(alive[(smallest < largest)[group]])
        size = min(2 * size, length)
        hashes = window_hashes(values, size)


def _in_smaller_document(windows: Windows):
    def judge(text: np.ndarray, bounds: np.ndarray, docs: np.ndarray, _) -> tuple:
        begins, ends, rows = word_spans(text, bounds)
        values = span_hashes(BYTE_VALUES[text], begins, ends)
        row, offset = window_starts(np.diff(rows) - windows.length + 1)
        found = shared_windows(values, rows[row] + offset, docs[row], windows.length, windows.gram)
        return row[found], offset[found]

    return judge


def _first_owner(rows: DataFrame) -> DataFrame:
    """The same for groups too large for one task: the smallest document per window hash."""
    owners = rows.groupBy("anchor", "window").agg(F.min("doc").alias("owner"))
    return rows.join(owners, ["anchor", "window"]).where("doc > owner")


def phrase_marks(docs: DataFrame, windows: Windows,
                 largest_group: int = LARGEST_GROUP) -> tuple[DataFrame, CommonRuns]:
    """Marks and common runs (see ``repeat_runs``) of all windows that also start in a smaller document."""
    found = classes(docs, windows)
    common, owners = split_common(
        found.where("doc < last").select("anchor", "content", "copies", F.col("doc").alias("owner")))
    copied = (runs_among(docs, windows, owners).where("doc > owner")
              .select("doc", "content", F.lit(0).alias("since"), F.lit(WHOLE_RUN).alias("until")))
    return copied.unionByName(judged(docs, found, windows, _in_smaller_document(windows),
                                     _first_owner, largest_group)), common


def _kept_words(text: bytes, words: np.ndarray, gone: np.ndarray) -> tuple:
    return (len(words), int(gone.sum()),
            b" ".join(text[a:b] for a, b in words[~gone].tolist()))


def remove_known_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 13,
                         largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Remove every word covered by a ``length``-word window of a smaller document.

    Words are runs of characters other than blank, tab and the line breaks, compared
    unchanged; all windows are judged on the input.  ``key`` must be unique.  Returns
    (key, n_words, n_removed, kept): kept words joined by one blank, as UTF-8 bytes.
    A null text has no words; texts shorter than a window keep everything; an empty
    table gives no rows.
    """
    source = keyed(docs, key, text)
    windows = Windows("word", length, max(1, length // 3))
    return (cut_marked(source, *phrase_marks(source, windows, largest_group), windows, _kept_words,
                       {"n_words": "long", "n_removed": "long", "kept": "binary"})
            .withColumnRenamed("doc", key))


def run_known_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of what is left of each document without 13-word windows of earlier documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return (remove_known_phrases(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
