"""Write pages to WARC archives and index all captures in one global order.

A payload is stored once: the capture with the largest id is a response record, equal
ones become revisit records that refer to it.  Reading an archive gives a run of index
entries that is sorted by URL key and time.  The runs are cut at common key ranges,
and a loser tree merges the pieces of each range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import utc_wall_clock
from larder.session import shared_dir

BREAK = "\r\n"
INDEX = pa.schema([("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()),
                   ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("refers_to", pa.int64())])
INDEX_DDL = ("url_key string, captured string, page_id long, record_type string, payload_bytes long, "
             "payload_digest string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 20 bits at a time, five hex digits become four letters."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), digits, letters)


def one_line(url: Column) -> Column:
    """The URL with blanks and control characters percent-encoded, so that it fits a header line."""
    blanks = F.replace(url, F.lit(" "), F.lit("%20"))
    controls = blanks
    for code in range(32):
        controls = F.replace(controls, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return F.when(blanks.rlike(r"[\x00-\x1f]"), controls).otherwise(blanks)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, per_file: int = 2_000) -> None:
    """Write one WARC record per row of (page_id, url, html, captured) to ``folder``.

    ``html`` is the payload in UTF-8 (null: empty).  Of equal payloads with
    ``least_bytes`` or more, that of the largest page_id is a response and the others
    revisit it.  Archives are gzip files of up to ``per_file`` records.
    """
    rows = pages.select(
        "page_id", F.coalesce("html", F.lit("")).alias("html"),
        one_line(F.coalesce("url", F.lit(""))).alias("url"),
        F.concat(F.replace(F.substring(utc_wall_clock(F.col("captured")).cast("string"), 1, 19), F.lit(" "), F.lit("T")),
                 F.lit("Z")).alias("captured")
    ).withColumn("digest", base32_sha1(F.col("html")))
    keepers = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    again = (F.col("page_id") != F.col("keeper")) & (F.octet_length("html") >= least_bytes)
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(BREAK))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.col("page_id"), F.lit(">")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.coalesce("captured", F.lit(""))),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(again, F.concat(
            line("WARC-Refers-To", F.lit("<urn:page:"), F.col("keeper"), F.lit(">")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("Content-Length", F.lit("0")), F.lit(BREAK))).otherwise(F.concat(
                line("Content-Length", F.octet_length("html")), F.lit(BREAK), F.col("html"))))
    (rows.join(keepers, "digest").select(record.alias("value")).write.option("lineSep", 2 * BREAK)
     .option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder))


def url_key(url: str) -> str:
    """Sortable form of a URL: host parts from the right, then path and query."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" * bool(parts.query))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record; content may hold anything, also record headers."""
    data, at = gzip.decompress(archive), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split(BREAK)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:stop]
        at = stop + 4


def _index_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of each archive, sorted."""
    page = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">"))
    for batch in batches:
        for archive in batch.column(0):
            run = []
            for headers, content in read_records(archive.as_py()):
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
                refers = headers.get("WARC-Refers-To")
                run.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], page(headers["WARC-Record-ID"]),
                            kind, len(content) if kind == "response" else None, digest, refers and page(refers)))
            run.sort(key=lambda entry: entry[:3])
            if run:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), INDEX)],
                                                 schema=INDEX)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each output replays one path of ``log2(runs)`` matches."""
    heads = [iter(run) for run in runs]
    size = 1 << max(0, len(heads) - 1).bit_length()
    # An exhausted run loses every match; the run's number breaks ties.
    take = lambda i: next(((False, item, i) for item in heads[i]), (True, (), i)) if i < len(heads) else (True, (), i)
    winners = [None] * size + [take(i) for i in range(size)]
    losers = [None] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node:2 * node + 2])
    best = winners[1]
    while not best[0]:
        yield best[1]
        node, best = (best[2] + size) // 2, take(best[2])
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted stretches in which a range's entries arrive."""
    table = pa.Table.from_batches(batches, INDEX)
    keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured", "page_id"))))
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [((keys[i], i) for i in range(a, b)) for a, b in zip(starts, starts[1:]) if b > a]
    order = np.fromiter((i for _, i in merge_runs(runs)), np.int64, len(keys))
    yield from table.take(pa.array(order)).to_batches(max_chunksize=10_000)


def capture_index(spark: SparkSession, folder: str, ranges: int | None = None) -> DataFrame:
    """Captures of all archives in ``folder``, ordered by URL key, time and page id.

    Partitions hold ascending ranges (by default as many as the session shuffles into);
    each is merged in one task, so choose enough for a range to fit in memory.  Ranges
    also split between captures of one URL.  Revisits have no payload of their own:
    ``payload_bytes`` is null and ``refers_to`` names the response.
    """
    runs = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
            .mapInArrow(_index_run, INDEX_DDL))
    order = ["url_key", "captured", "page_id"]
    spread = runs.repartitionByRange(ranges, *order) if ranges else runs.repartitionByRange(*order)
    return spread.mapInArrow(_merge_range, INDEX_DDL)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and return what their index says of each.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, url_key);
    size and digest are those of the full payload, for revisits taken from the response
    they refer to.  ``page_id`` must be unique; an empty table gives no rows.
    """
    write_archives(pages, folder)
    index = capture_index(pages.sparkSession, folder)
    stored = index.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    revisits = index.where("record_type = 'revisit'").drop("payload_bytes").join(stored, "refers_to").withColumnRenamed(
        "stored_bytes", "payload_bytes")
    return index.where("record_type = 'response'").unionByName(revisits).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def run_archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and index them; page ids stand in for the capture times that the table lacks."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").withColumn("captured", F.timestamp_seconds("page_id"))
    return archived_pages(pages, f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}")
