"""Fetch source files over HTTP(S) (or file://) into a landing folder, in parallel.

The URL list is a DataFrame; ``mapInPandas`` gives each task a share of the
URLs, and every file is streamed to disk in chunks, so memory stays constant
whatever the file size.  The landing folder must be a file system mounted at
the same path on every executor (a shared volume); the loads then read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("status", T.IntegerType()),
])

DEFAULT_TIMEOUT_SECONDS = 30


def local_path(path: str) -> str:
    """A ``file:`` URI (``file:/x`` or ``file:///x``) as a plain path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


class FetchError(RuntimeError):
    """A source could not be fetched (error status, timeout or unreachable host)."""


def fetch_to_landing(urls: DataFrame, landing_dir: str, timeout: float = DEFAULT_TIMEOUT_SECONDS,
                     parallelism: int | None = None) -> DataFrame:
    """Download every ``url`` (column ``url``, optional ``name``) into ``landing_dir``.

    A ``name`` may hold folders, so that the files of one export land together.

    Any error status, timeout or unreachable source fails the task and so the
    job.  Returns one row per URL with the landed path, its size and status.
    """
    landing = local_path(landing_dir)
    if "name" not in urls.columns:
        urls = urls.withColumn("name", F.element_at(F.split("url", "/"), -1))
    if parallelism:
        urls = urls.repartition(parallelism)

    # Defined here so it is shipped to executors with the job.
    def fetch(batches):
        import os
        import shutil
        import urllib.error
        import urllib.request

        import pandas as pd

        if not os.path.isabs(landing):
            raise FetchError(f"landing folder must be an absolute mounted path: {landing}")
        os.makedirs(landing, exist_ok=True)
        for pdf in batches:
            out = []
            for url, name in zip(pdf["url"], pdf["name"]):
                target = os.path.join(landing, name)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp, open(target, "wb") as fh:
                        shutil.copyfileobj(resp, fh, length=1 << 20)
                        status = getattr(resp, "status", None) or 200
                except urllib.error.HTTPError as err:
                    raise FetchError(f"{url}: HTTP {err.code}") from err
                except (urllib.error.URLError, TimeoutError, OSError) as err:
                    raise FetchError(f"{url}: {err}") from err
                out.append((url, target, os.path.getsize(target), int(status)))
            yield pd.DataFrame(out, columns=["url", "path", "bytes", "status"])

    return urls.select("url", "name").mapInPandas(fetch, FETCH_SCHEMA)
