"""Vectors of whole numbers, read from array columns a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of vectors that one working array holds.
_BYTES = 4 << 20


def on_grid(rows: DataFrame, vector: str, steps: int, origin: int = 0) -> DataFrame:
    """``rows`` with each entry c of ``vector`` as the whole number floor(steps * c) + origin.

    Rows whose vector is NULL, empty, or holds NULL, NaN or infinite entries are left out.
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    def step(entry: Column) -> Column:
        return F.floor(entry.cast("double") * steps) + F.lit(origin).cast("long")

    return (rows.where((F.size(vector) > 0) & F.forall(vector, finite))
            .withColumn(vector, F.transform(vector, step)))


def vector_length(rows: DataFrame, vector: str) -> int:
    """How many entries the vectors have, 0 if there are none; they must all have the same number."""
    shortest, longest = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if shortest != longest:
        raise ValueError(f"vectors in {vector} have between {shortest} and {longest} entries")
    return longest or 0


def matrices(batches: Iterator[pa.RecordBatch], vector: str, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a few megabytes, each with its vectors as the rows of a matrix."""
    rows = max(1, _BYTES // max(1, 8 * length))
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part, part.column(vector).flatten().to_numpy().reshape(len(part), length)
