"""Compression of embeddings to short codes, with exact whole-number arithmetic.

Vectors are cut into parts, and each part becomes the number of its nearest entry in
a codebook of its own. The codebooks are learnt from all vectors: every
round assigns each part to an entry and moves the entries to the mean of their parts.

The nearest entry is found by equal-average search. Entries are sorted by the sum of
their components, and the search starts at the part's own sum and works outwards on
both sides. With k components, two vectors whose sums differ by g are at least
g * g / k apart (squared), so a side is done once that exceeds the best distance found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.sums import summed
from marketlake.llm.vectors import matrices, vector_length
from marketlake.session import workspace


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``parts``: the index of its nearest entry, the lowest of equally near ones, and the squared distance."""
    width = parts.shape[1]
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if (2 * width * largest) ** 2 >= 2**63:
        raise ValueError(f"a vector component of {largest} is too large for exact distances")
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    start = np.searchsorted(sums, own)
    best = np.full(len(parts), 2**63 // width - 1)
    index = np.full(len(parts), len(entries))
    sides = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
    for step in range(len(entries)):
        for way, rows in sides.items():
            at = start[rows] + (step if way > 0 else -1 - step)
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            open_ = (sums[at] - own[rows]) ** 2 <= best[rows] * width
            rows, at = rows[open_], order[at[open_]]
            sides[way] = rows
            apart = parts[rows] - entries[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[rows]) | ((distance == best[rows]) & (at < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], at[better]
        if not len(sides[1]) and not len(sides[-1]):
            break
    return index, best


def learn_codebooks(rows: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256,
                    rounds: int = 4) -> np.ndarray:
    """Codebooks as an array by part, entry and component; empty for an empty table.

    They start as the parts of the vectors with the least keys (equal keys by vector, NULL
    keys last), as many as there are up to ``entries``. An entry that no part is nearest to stays.
    """
    size = vector_length(rows, vector)
    if size % parts:
        raise ValueError(f"vectors of {size} entries can't be cut into {parts} equal parts")
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    width = size // parts
    books = np.array([row[0] for row in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if size else 0):
        def moved(batches, books=books):
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for _, found in matrices(batches, vector, size):
                for part, book in enumerate(books):
                    own = found[:, part * width:(part + 1) * width]
                    index, _ = nearest(own, book)
                    np.add.at(total[part], index, np.column_stack([own, np.ones(len(own), np.int64)]))
            return total.ravel()

        total = summed(rows.select(vector), moved, np.int64).reshape(*books.shape[:2], width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(rows: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` and ``error`` in place of the vector.

    ``code`` is a binary value that holds the index of each part's entry in one byte; ``error`` is the
    squared distance between the vector and what its code stands for. Columns of those
    names in ``rows`` are replaced.
    """
    if books.shape[1] > 256:
        raise ValueError("codes of one byte a part allow 256 entries at most")
    width = books.shape[2]
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)

    def coded(batches):
        for batch, found in matrices(batches, vector, width * len(books)):
            near = [nearest(found[:, i * width:(i + 1) * width], book) for i, book in enumerate(books)]
            codes = np.column_stack([index for index, _ in near]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in near))], names=[*others, "code", "error"])

    return rows.select(*others, vector).mapInArrow(coded, f"{kinds}, code binary, error bigint")


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4,
                     entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learns codebooks from all vectors; returns the coded rows, checkpointed, and the codebooks.

    ``vector`` holds arrays of whole numbers of one length, without NULLs. An empty
    table gives no rows and empty codebooks.
    """
    workspace(rows.sparkSession)
    books = learn_codebooks(rows, key, vector, parts, entries, rounds)
    return encode_vectors(rows, vector, books).checkpoint(), books
