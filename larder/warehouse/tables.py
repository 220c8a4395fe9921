"""Store tables by (layer, name), replacing them whole without exposing partial writes.

Every store writes a new version folder ``<root>/<layer>/<name>/<version>``.
Only after the write commits is the version added to a manifest table
(``<root>/_manifest``) and the catalog views repointed:

* ``<layer>.<name>`` and the flat name ``<layer>_<name>`` in the default
  database, so documented SQL runs unchanged;
* a failed or stopped write leaves an unregistered folder behind and readers
  keep seeing the previous version;
* the schema may change between versions, since each view is replaced whole.

A new session calls :meth:`Warehouse.restore` to re-register the newest
committed version of every table from the manifest.

Tables that are joined or grouped by one key every refresh (orders, order
lines and tickets by ``order_id``) can be stored bucketed by it.  The write
then pays one shuffle, and every later aggregation or join on that key reads
the buckets in place without an exchange.  The bucket spec is kept in the
manifest, so a new session registers the same bucketed table again.  Rows without a key
would all share one bucket, so they are kept beside the buckets, in files that any number
of tasks can read.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import shared_dir

log = logging.getLogger("larder")

LAYERS = ("bronze", "silver", "gold")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("bucket_cols", T.ArrayType(T.StringType())),
    T.StructField("num_buckets", T.IntegerType()),
    T.StructField("keyless_rows", T.LongType()),
])

_KEYED = "__keyed"  # partition column of bucketed tables: whether the row has a key


@dataclass
class StoredTable:
    layer: str
    table_name: str
    version: str
    path: str
    row_count: int
    columns: list[str]
    metrics: dict
    bucket_cols: list[str] | None = None
    num_buckets: int | None = None
    keyless_rows: int | None = None  # None: rows without a key are in the buckets, or there are none

    @property
    def physical_name(self) -> str:
        """Catalog name of the bucketed table behind the published view."""
        return f"{self.table_name}__v{self.version.replace('-', '_')}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _spread(df: DataFrame, cols: Sequence[str]) -> list:
    """Keys that deal rows to write tasks as buckets do, but rows without a key to all of them."""
    if len(cols) > 1 or df.schema[cols[0]].dataType != T.LongType():
        return [F.col(_quote(c)) for c in cols]
    return [F.coalesce(F.col(_quote(cols[0])), F.xxhash64(*(F.col(_quote(c)) for c in df.columns)))]


class Warehouse:
    """Versioned Parquet tables under ``root``, published as catalog views."""

    def __init__(self, spark: SparkSession, root: str, layers: tuple[str, ...] = LAYERS,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layers = layers
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._committed: dict[tuple[str, str], StoredTable] | None = None

    def _committed_tables(self) -> dict[tuple[str, str], StoredTable]:
        """Newest committed version per table of this warehouse (read once, then kept current)."""
        if self._committed is None:
            try:
                rows = self.committed_versions().collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            self._committed = {
                (r["layer"], r["table_name"]): StoredTable(
                    r["layer"], r["table_name"], r["version"], r["path"], r["row_count"],
                    list(r["columns"]), {}, r["bucket_cols"], r["num_buckets"], r["keyless_rows"])
                for r in rows}
        return self._committed

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def ensure_layers(self) -> None:
        """Create the layer namespaces if missing (idempotent)."""
        for layer in self.layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")

    def _dealt(self, df: DataFrame | list[DataFrame], cols: Sequence[str]) -> DataFrame:
        """Rows dealt to tasks by bucket.  Of parts, the first stays in place if it is in such buckets already."""
        if isinstance(df, DataFrame):
            return df.repartition(self.buckets, *_spread(df, cols))
        with_key, *without = df
        return reduce(DataFrame.unionAll, [with_key.repartition(self.buckets, *map(_quote, cols)), *without])

    def store(self, layer: str, name: str, df: DataFrame | list[DataFrame], bucket_by: Sequence[str] | None = None,
              finish: Callable[[DataFrame], DataFrame] | None = None, **metrics) -> StoredTable:
        """Write ``df`` as a new version of ``layer.name`` and publish it.

        ``bucket_by`` stores the table bucketed (and sorted) by those columns in
        the warehouse's number of buckets.  ``finish`` completes the rows once they are dealt
        to buckets, so that columns it adds are not moved; it must keep the bucket columns and
        leave rows in place, as a join to a broadcast table does.  A bucketed table may come in
        two parts, as :meth:`parts` gives them.  ``metrics`` are extra named
        aggregate columns computed during the same write (e.g. an average to
        log); their values come back on the result.
        """
        if not isinstance(df, DataFrame) and not (isinstance(df, list) and bucket_by):
            raise TypeError(f"can only store a DataFrame, got {type(df).__name__}")
        if layer not in self.layers:
            raise ValueError(f"unknown layer {layer!r}; expected one of {self.layers}")
        self.ensure_layers()
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/{name}/{version}"
        observation = Observation(f"store_{layer}_{name}_{version}")
        cols = list(bucket_by) if bucket_by else None
        apart = cols is not None and len(cols) == 1
        keyless = F.count_if(F.col(_quote(cols[0])).isNull()) if apart else F.lit(None).cast("bigint")
        # Counted after the shuffle, as Spark leaves out the steps before one that moves no rows.
        placed = self._dealt(df, cols) if cols else df
        df = placed = finish(placed) if finish else placed
        observed = placed.observe(observation, F.count(F.lit(1)).alias("row_count"), keyless.alias("keyless_rows"),
                                  *[col.alias(key) for key, col in metrics.items()])
        stored = StoredTable(layer, name, version, path, 0, list(df.columns), {},
                             cols, self.buckets if cols else None)
        if cols:
            rows = observed.withColumn(_KEYED, F.col(_quote(cols[0])).isNotNull()) if apart else observed
            (rows.write.mode("errorifexists").format("parquet").option("compression", "zstd").partitionBy(*[_KEYED] * apart)
             .bucketBy(self.buckets, *cols).sortBy(*cols).option("path", path)
             .saveAsTable(f"{_quote(layer)}.{_quote(stored.physical_name)}"))
        else:
            observed.write.mode("errorifexists").parquet(path, compression="zstd")
        values = observation.get
        stored.row_count, stored.keyless_rows = int(values["row_count"]), values["keyless_rows"]
        if apart and not stored.row_count:  # without rows there are no partitions, so a plain file keeps the columns
            df.limit(0).write.mode("append").parquet(path)
            stored.bucket_cols = stored.num_buckets = stored.keyless_rows = None
        stored.metrics = {k: values.get(k) for k in metrics}
        self._record(stored)
        self._committed_tables()[(layer, name)] = stored
        self._publish(stored)
        log.info("stored %s.%s: %s rows; columns %s", layer, name, stored.row_count, stored.columns)
        return stored

    def _record(self, stored: StoredTable) -> None:
        entry = self.spark.createDataFrame(
            [(stored.layer, stored.table_name, stored.version, stored.path, stored.row_count,
              stored.columns, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
              stored.bucket_cols, stored.num_buckets, stored.keyless_rows)],
            MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def _buckets(self, stored: StoredTable) -> str:
        """The bucketed table behind a stored table, registered if this session doesn't know it."""
        physical = f"{_quote(stored.layer)}.{_quote(stored.physical_name)}"
        if not self.spark.catalog.tableExists(f"{stored.layer}.{stored.physical_name}"):
            schema = self.spark.read.parquet(stored.path).schema
            columns = ", ".join(f"{_quote(f.name)} {'boolean' if f.name == _KEYED else f.dataType.simpleString()}"
                                for f in schema.fields)
            keys = ", ".join(_quote(c) for c in stored.bucket_cols)
            apart = stored.keyless_rows is not None
            self.spark.sql(
                f"CREATE TABLE {physical} ({columns}) USING parquet {f'PARTITIONED BY ({_KEYED}) ' if apart else ''}"
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {stored.num_buckets} BUCKETS LOCATION '{stored.path}'")
            if apart:
                self.spark.catalog.recoverPartitions(physical)
        return physical

    def _selects(self, stored: StoredTable) -> list[str]:
        """Queries that together give the table: its rows, or those with a key and those without."""
        if not stored.bucket_cols:
            return [f"SELECT * FROM parquet.{_quote(stored.path)}"]
        buckets, columns = self._buckets(stored), [_quote(c) for c in stored.columns]
        if stored.keyless_rows is None:
            return [f"SELECT * FROM {buckets}"]
        selects = [f"SELECT {', '.join(columns)} FROM {buckets} WHERE {_KEYED}"]
        if stored.keyless_rows:
            # A null in place of the key lets Spark leave these rows out wherever a key is required.
            key = stored.bucket_cols[0]
            dtype = self.spark.table(buckets).schema[key].dataType.simpleString()
            without = [f"CAST(NULL AS {dtype}) AS {c}" if c == _quote(key) else c for c in columns]
            selects.append(f"SELECT {', '.join(without)} FROM parquet.{_quote(f'{stored.path}/{_KEYED}=false')}")
        return selects

    def _publish(self, stored: StoredTable) -> None:
        source = " UNION ALL ".join(self._selects(stored))
        layer, name = stored.layer, stored.table_name
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(layer)}.{_quote(name)} AS {source}")
        self.spark.sql(f"CREATE OR REPLACE VIEW default.{_quote(layer + '_' + name)} AS {source}")

    def parts(self, layer: str, name: str) -> list[DataFrame]:
        """The newest committed version: its rows, or those with a key and then those without.

        Work on the first part alone uses the buckets; on all rows at once it has to shuffle them.
        """
        stored = self._committed_tables().get((layer, name))
        if stored is None:
            raise KeyError(f"no committed table {layer}.{name} under {self.root}")
        if not stored.bucket_cols:
            return [self.spark.read.parquet(stored.path)]
        return [self.spark.sql(select) for select in self._selects(stored)]

    def table(self, layer: str, name: str) -> DataFrame:
        """The newest committed version of ``layer.name`` in this warehouse."""
        return reduce(DataFrame.unionAll, self.parts(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self._committed_tables()

    def committed_versions(self) -> DataFrame:
        """Newest committed version per table, from the manifest."""
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        newest = F.max_by(F.struct("path", "row_count", "columns", "version", "bucket_cols", "num_buckets",
                                   "keyless_rows"),
                          F.struct("committed_at", "version"))
        return (manifest.groupBy("layer", "table_name").agg(newest.alias("v"))
                .select("layer", "table_name", "v.version", "v.path", "v.row_count", "v.columns",
                        "v.bucket_cols", "v.num_buckets", "v.keyless_rows"))

    def restore(self) -> list[tuple[str, str]]:
        """Re-register the newest committed version of every table in this session.

        Folders of writes that never committed are ignored.  Returns the
        (layer, name) pairs registered; the manifest holds one small row per
        stored version, so only that listing reaches the driver.
        """
        self.ensure_layers()
        self._committed = None
        tables = self._committed_tables()
        for stored in tables.values():
            self._publish(stored)
        return list(tables)

    def list_tables(self) -> DataFrame:
        """Stored tables of this warehouse's layers, whatever else the session's catalog holds."""
        rows = [key for key in self._committed_tables() if key[0] in self.layers]
        return self.spark.createDataFrame(sorted(rows), "layer string, table_name string")

    def audit(self) -> DataFrame:
        """Row count and column list of the published version of every table."""
        return (self.committed_versions().where(F.col("layer").isin(*self.layers))
                .select("layer", "table_name", "row_count", "columns"))


def reports_warehouse(spark: SparkSession) -> Warehouse:
    """Where single reports and models keep their results: one warehouse in the session's shared folder."""
    return Warehouse(spark, f"{shared_dir(spark)}/reports", layers=("reports",))


def revert(wh: Warehouse, layer: str, name: str, version: str) -> None:
    """Publish an earlier committed version again, recording it as the newest commit."""
    row = (wh.spark.read.schema(MANIFEST_SCHEMA).parquet(wh.manifest_path)
           .where((F.col("layer") == layer) & (F.col("table_name") == name) & (F.col("version") == version))
           .limit(1).collect())
    if not row:
        raise KeyError(f"no committed version {version} of {layer}.{name}")
    r = row[0]
    stored = StoredTable(layer, name, version, r["path"], r["row_count"], list(r["columns"]), {},
                         r["bucket_cols"], r["num_buckets"], r["keyless_rows"])
    wh._record(stored)
    wh._committed_tables()[(layer, name)] = stored
    wh._publish(stored)
