"""Element-wise sums of many equally long vectors, added up in a tree of tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTORS = "slot long, sums array<double>"
FAN_IN = 64


def vector_batch(vectors: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Rows (slot, sums) from numbered vectors."""
    slots, sums = zip(*vectors) if (vectors := list(vectors)) else ((), ())
    offsets = np.cumsum([0, *map(len, sums)]).astype(np.int32)
    values = pa.array(np.concatenate([np.zeros(0), *sums]))
    return pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                                      ["slot", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            vector = vector.values.to_numpy()
            totals[slot] = totals[slot] + vector if slot in totals else vector.copy()
    if totals:
        yield vector_batch(totals.items())


def tree_sum(vectors: DataFrame) -> DataFrame:
    """One vector per slot: the sum of all vectors (slot, sums) with that number.

    The vectors of up to 64 tasks are added first, then these sums.  Sums of whole numbers
    are exact, whatever the order, as long as they stay below 2**53.
    """
    branches = vectors.withColumn("branch", F.floor(F.spark_partition_id() / FAN_IN)).repartition("slot", "branch")
    return (branches.select("slot", "sums").mapInArrow(_add, VECTORS)
            .repartition("slot").mapInArrow(_add, VECTORS))
