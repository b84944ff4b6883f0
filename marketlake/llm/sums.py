"""Sums of numeric arrays that tasks work out for their parts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the last parts, before the driver adds up theirs.
FAN_IN = 8
#: Parts that one task adds up on the levels before.
PARTS = 16


def summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
           dtype: type = np.float64) -> np.ndarray | float:
    """The sum over all tasks of ``part(batches)``, an array of fixed size; 0.0 without tasks.

    The parts are added up in levels, so neither one task nor the driver receives
    more of them when the table has more partitions.
    """
    def parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array([part(batches).astype(dtype).tobytes()])], names=["part"])

    def total(batches):
        held = None
        for batch in batches:
            for value in batch.column("part"):
                found = np.frombuffer(value.as_buffer(), dtype)
                held = found.copy() if held is None else np.add(held, found, out=held)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()])], names=["part"])

    tasks = rows.rdd.getNumPartitions()
    totals = rows.mapInArrow(parts, "part binary")
    while tasks > FAN_IN:
        tasks = max(FAN_IN, -(-tasks // PARTS))
        totals = totals.repartition(tasks).mapInArrow(total, "part binary")
    return sum((np.frombuffer(row.part, dtype) for row in totals.collect()), 0.0 if dtype is np.float64 else 0)
