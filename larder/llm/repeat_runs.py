"""Find windows of text that occur more than once, without shuffling every window.

Windows of a fixed length (in bytes or words) are cut into runs that share an
anchor (see ``text_arrays.anchored_runs``).  Equal windows always have equal
anchors, so only runs with the same anchor need comparing.  Runs with equal
content collapse into one class with a count before any comparison; what remains
contested are different runs around one anchor.  The callers resolve those, each
by its own method, and report marks: (document, run content, first and end window
to remove).  ``cut_marked`` then removes what the marked windows cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import (BYTE_VALUES, anchored_runs, span_hashes, text_blocks, window_hashes,
                                    word_spans)
from larder.session import shared_dir, stored

WHOLE_RUN = 2**31 - 1
NO_KEY = -(2**63)
GROUP_BYTES = 1 << 19
LARGEST_GROUP = 20_000
COMMON_RUNS = 1 << 16
MARKS = "doc long, content long, since int, until int"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` bytes or words, anchored on grams of ``gram``."""

    unit: str
    length: int
    gram: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple:
        """Symbol values, their row offsets, and each symbol's start and end byte (None for bytes)."""
        if self.unit == "byte":
            return BYTE_VALUES[data], offsets, None, None
        starts, ends, rows = word_spans(data, offsets)
        return span_hashes(BYTE_VALUES[data], starts, ends), rows, starts, ends


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Columns (doc, text).  A null key becomes ``NO_KEY``, so that no join needs to filter the
    documents and all of them read the same shuffled copy."""
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


@dataclass(frozen=True)
class CommonRuns:
    """Runs that very many documents share: sorted contents, and the first document of each if that one keeps it."""

    contents: np.ndarray
    owners: np.ndarray | None

    def hit(self, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which of these runs are common and to be removed from their document."""
        if not len(self.contents):
            return np.zeros(len(content), bool)
        at = np.minimum(np.searchsorted(self.contents, content), len(self.contents) - 1)
        hit = self.contents[at] == content
        return hit if self.owners is None else hit & (doc > self.owners[at])


def split_common(repeated: DataFrame) -> tuple[CommonRuns, DataFrame]:
    """Take the most common runs out of (anchor, content, copies and perhaps owner).

    A run is common if it makes up one 65,536th of all occurrences, so there are at most as
    many, and every task can hold them.  Their occurrences are found where texts are cut
    and never cross a shuffle, however many documents share a passage.
    """
    total = repeated.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") * COMMON_RUNS >= total
    rows = repeated.where(common).drop("anchor", "copies").orderBy("content").toArrow()
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    return CommonRuns(columns["content"], columns.get("owner")), repeated.where(~common).drop("copies")


def runs_among(docs: DataFrame, windows: Windows, wanted: DataFrame) -> DataFrame:
    """The runs of ``docs`` (columns ``doc``, ``text``) that ``wanted`` lists by (anchor, content).

    Returns (doc, content) and the other columns of ``wanted``, one row per run.  A batch
    sends each run once with the list of its documents, and the lists are opened after the
    join, so a passage that many documents share crosses the shuffle as a few rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, doc = _batch_runs(batch, windows)
            heads = _run_heads(anchor, content)
            if len(anchor):
                lists = pa.ListArray.from_arrays(np.append(heads, len(doc)).astype(np.int32), pa.array(doc))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[heads]), pa.array(content[heads]), lists],
                                                 ["anchor", "content", "docs"])

    sent = docs.select("doc", "text").mapInArrow(cut, "anchor long, content long, docs array<long>")
    return sent.join(wanted, ["anchor", "content"]).withColumn("doc", F.explode("docs")).drop("anchor", "docs")


def _batch_runs(batch: pa.RecordBatch, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content and document of all runs of a batch, equal runs next to each other."""
    ids, parts = batch.column(0).to_numpy(zero_copy_only=False), [(np.zeros(0, np.int64),) * 3]
    for first, _, data, offsets in text_blocks(batch.column(1)):
        values, rows, _, _ = windows.symbols(data, offsets)
        row, _, _, anchor, content = anchored_runs(values, rows, windows.length, windows.gram)
        parts.append((_signed(anchor), _signed(content), ids[first + row]))
    anchor, content, doc = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(content)
    order = order[np.argsort(anchor[order], kind="stable")]
    return anchor[order], content[order], doc[order]


def _run_heads(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Where each distinct run begins."""
    return np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))[:len(anchor)]


def classes(docs: DataFrame, windows: Windows) -> DataFrame:
    """Distinct runs that occur more than once or share their anchor with another run.

    One row (anchor, content, copies, doc, last, size): how often the run occurs, its
    smallest and largest document, and how many distinct runs its anchor has.  Each
    batch counts its own runs before the shuffle, so a run that a large share of the
    documents has reaches the next stage as a few rows.  The result is stored in the
    cluster's shared folder, as several steps read it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, doc = _batch_runs(batch, windows)
            if not len(anchor):
                continue
            heads = _run_heads(anchor, content)
            lowest = np.minimum.reduceat(doc, heads)
            # The distance to the largest document is mostly zero, which packs well.
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[heads]), pa.array(content[heads]),
                 pa.array(np.diff(np.append(heads, len(anchor)))),
                 pa.array(lowest), pa.array(np.maximum.reduceat(doc, heads) - lowest)],
                ["anchor", "content", "copies", "doc", "spread"])

    shared_dir(docs.sparkSession)
    return (docs.select("doc", "text")
            .mapInArrow(count, "anchor long, content long, copies long, doc long, spread long")
            .repartition("anchor").groupBy("anchor", "content")
            .agg(F.sum("copies").alias("copies"), F.min("doc").alias("doc"), F.max(F.expr("doc + spread")).alias("last"))
            .withColumn("size", F.count("*").over(Window.partitionBy("anchor")))
            .where("copies > 1 or size > 1").checkpoint())


def contested_text(docs: DataFrame, contested: DataFrame, windows: Windows) -> DataFrame:
    """The text (binary) of one copy of each contested class, from the document ``doc``.

    ``contested`` has (doc, anchor, content, copies); the result adds ``body``.
    """
    wanted = (contested.groupBy("doc")
              .agg(F.collect_list(F.struct("content", "anchor", "copies")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            bounds, items = lists.offsets.to_numpy(), lists.values
            content, anchors, copies = (items.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for first, _, data, offsets in text_blocks(batch.column(1)):
                values, rows, begins, ends = windows.symbols(data, offsets)
                row, start, count, _, found = anchored_runs(values, rows, windows.length, windows.gram)
                out, raw = [], data.tobytes()
                for i in np.unique(row):
                    mine = np.flatnonzero(row == i)
                    want = slice(bounds[first + i], bounds[first + i + 1])
                    keys, at = np.unique(_signed(found[mine]), return_index=True)
                    place = np.searchsorted(keys, content[want])
                    for j, k in enumerate(mine[at[place]], want.start):
                        s = rows[i] + start[k]
                        e = s + count[k] + windows.length - 1
                        a, b = (s, e) if begins is None else (begins[s], ends[e - 1])
                        out.append((ids[first + i], anchors[j], content[j], copies[j], raw[a:b]))
                if out:
                    columns = list(zip(*out))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                        ["doc", "anchor", "content", "copies", "body"])

    return (docs.select("doc", "text").join(wanted, "doc")
            .mapInArrow(cut, "doc long, anchor long, content long, copies long, body binary"))


def window_starts(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of every window, given the number of windows in each row."""
    count = np.maximum(count, 0)
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def judged(docs: DataFrame, found: DataFrame, windows: Windows, judge: Callable, judge_large: Callable,
           largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Marks from comparing the different runs around each anchor.

    ``found`` is the result of ``classes``.  Groups of up to ``largest_group`` runs are
    compared inside a task, several groups at a time: ``judge(bytes, bounds, docs, copies)`` gets the runs' texts and returns the
    row and offset of each window to mark, in ascending order.  Larger groups are
    spread out instead: ``judge_large`` gets a DataFrame with one row per window
    (doc, anchor, content, copies, since, window hash) and returns those to mark.
    """
    near = contested_text(docs, found.where(F.col("size").between(2, largest_group)), windows)
    far = contested_text(docs, found.where(F.col("size") > largest_group), windows)
    marks = near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_by_group(judge), MARKS)
    rows = far.mapInArrow(_each_window(windows),
                          "doc long, anchor long, content long, copies long, since int, window long")
    return marks.unionByName(judge_large(rows).select(
        "doc", "content", "since", (F.col("since") + 1).alias("until")))


def _by_group(judge: Callable) -> Callable:
    """Feed rows that are sorted by anchor to ``judge``, whole groups at a time."""
    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        docs, content, copies = (table[c].to_numpy() for c in ("doc", "content", "copies"))
        bodies = table["body"].combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
        text = np.frombuffer(bodies.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        row, offset = judge(text, bounds - bounds[0], docs, copies)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row[new]]), pa.array(content[row[new]]),
             pa.array(offset[new].astype(np.int32)), pa.array((offset[last] + 1).astype(np.int32))],
            ["doc", "content", "since", "until"])

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchors = batch.column(1).to_numpy()
            if not len(anchors):
                continue
            breaks = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if last is not None and anchors[0] != last:
                breaks = np.insert(breaks, 0, 0)
            ends = np.cumsum(pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False))
            at = 0
            for cut in breaks:
                now = int(ends[cut - 1]) if cut else 0
                before = int(ends[at - 1]) if at else 0
                if size + now - before >= GROUP_BYTES:
                    yield solve([*held, batch.slice(at, cut - at)])
                    held, size, at = [], 0, cut
            held.append(batch.slice(at))
            size += int(ends[-1]) - (int(ends[at - 1]) if at else 0)
            last = anchors[-1]
        if held:
            yield solve(held)

    return feed


def _each_window(windows: Windows) -> Callable:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(4)):
                values, rows, _, _ = windows.symbols(data, offsets)
                row, offset = window_starts(np.diff(rows) - windows.length + 1)
                hashes = window_hashes(values, windows.length)[rows[row] + offset]
                same = [pa.array(batch.column(c).to_numpy()[first + row]) for c in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(offset.astype(np.int32)), pa.array(_signed(hashes))],
                    ["doc", "anchor", "content", "copies", "since", "window"])

    return explode


def cut_marked(docs: DataFrame, marks: DataFrame, common: CommonRuns, windows: Windows,
               finish: Callable[[bytes, np.ndarray, np.ndarray], tuple],
               fields: dict[str, str]) -> DataFrame:
    """Apply ``finish`` to every document: (its bytes, symbol bounds, symbols to remove) -> ``fields``.

    ``marks`` has the columns of ``MARKS``; what they and the common runs cover is removed.
    Symbol bounds are an (n, 2) array of word positions, or empty for byte windows.
    """
    # Stored first, so that no task compares runs and cuts texts at the same time.
    per_doc = stored(marks).groupBy("doc").agg(F.collect_list(F.struct("content", "since", "until")).alias("marks"))
    shared = docs.sparkSession.sparkContext.broadcast(common)
    names = ["doc", *fields]
    schema = ", ".join(["doc long", *(f"{n} {t}" for n, t in fields.items())])
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy()
            content, since, until = (lists.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for first, end, data, offsets in text_blocks(batch.column(1)):
                values, rows, begins, ends = windows.symbols(data, offsets)
                row, start, count, _, found = anchored_runs(values, rows, windows.length, windows.gram)
                hit = shared.value.hit(_signed(found), ids[first + row])
                start, count = (rows[row] + start)[hit], count[hit]
                gone = _spans(len(values), start, start + count + windows.length - 1)
                for i in range(end - first):
                    want = slice(bounds[first + i], bounds[first + i + 1])
                    if want.start == want.stop:
                        continue
                    own = slice(rows[i], rows[i + 1])
                    gone[own] |= _covered(values[own], windows, content[want], since[want], until[want])
                out, raw = [], data.tobytes()
                for i in range(end - first):
                    own = slice(rows[i], rows[i + 1])
                    words = (np.zeros((0, 2), np.int64) if begins is None
                             else np.stack([begins[own], ends[own]], 1) - offsets[i])
                    out.append(finish(raw[offsets[i]:offsets[i + 1]], words, gone[own]))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     *(pa.array(c, kinds[t]) for c, t in zip(columns, fields.values()))], names)

    none = F.array().cast("array<struct<content:long,since:int,until:int>>")
    return (docs.select("doc", "text").join(per_doc, "doc", "left")
            .withColumn("marks", F.coalesce("marks", none)).mapInArrow(apply, schema)
            .withColumn("doc", F.nullif("doc", F.lit(NO_KEY))))


def _covered(values: np.ndarray, windows: Windows, content: np.ndarray, since: np.ndarray,
             until: np.ndarray) -> np.ndarray:
    """Which symbols of one document lie in a marked window."""
    _, start, count, _, found = anchored_runs(values, np.array([0, len(values)]), windows.length, windows.gram)
    order = np.argsort(_signed(found), kind="stable")
    keys = _signed(found)[order]
    low, high = np.searchsorted(keys, content, "left"), np.searchsorted(keys, content, "right")
    mark = np.repeat(np.arange(len(content)), high - low)
    run = order[np.arange(len(mark)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[mark]]
    return _spans(len(values), start[run] + since[mark],
                  start[run] + np.minimum(until[mark], count[run]) + windows.length - 1)


def _spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
