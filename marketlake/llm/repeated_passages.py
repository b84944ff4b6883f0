"""Removes passages that an earlier document has word for word.

A passage is a window of a fixed number of consecutive words. Each window has an
anchor: the least hash among the half-windows in it, so that equal windows have
equal anchors, and neighbouring windows mostly share theirs. The work narrows
down in three steps:

1. Texts with the same words are one text from here on; of those, all but the
   first document are removed whole.
2. Anchors that lie in one text only can't belong to a repeated window.
3. The windows of the remaining anchors are grouped by their hash, which gives
   each window's first document; later ones lose the words it covers.

Groups are counted, never gathered, so a passage may lie in any share of the
documents. Hashes have 64 bits.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.joins import splittable_join
from marketlake.llm.text import Words, range_hashes, small_batches
from marketlake.session import workspace


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of the window at each word; empty if the text is shorter than one."""
    if len(hashes) < window:
        return hashes[:0]
    half = window // 2
    starts = np.arange(len(hashes) - half + 1)
    return sliding_window_view(range_hashes(hashes, starts, starts + half), window - half + 1).min(axis=1)


def _joined(words: Words, row: int, keep: np.ndarray | None = None) -> bytes:
    """The words of a row, or those to keep, joined by single spaces."""
    found = words.data[words.rows[row]:words.rows[row + 1]].tobytes().split()
    return b" ".join(found if keep is None else [word for word, kept in zip(found, keep) if kept])


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """What is left of each text without the windows that an earlier document has.

    Returns per row of ``docs``: ``key``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, a lowercase hex hash of the kept words joined by one space.
    A word goes if a window that covers it also starts in a document with a
    smaller ``key``; windows are judged on the texts as they came in. Missing,
    wordless and shorter texts lose nothing. A document without a key loses
    nothing and removes nothing. Rows that repeat a key don't remove each other.
    """
    workspace(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def measured(batches):
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"))
            hashes, bounds = words.hashes(), words.bounds
            whole = range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
            found = [np.unique(anchors(hashes[a:b], window)).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(bounds)), pa.array(whole),
                 pa.array([sha256(_joined(words, i)).digest() for i in range(len(batch))], pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], names=["key", "n_words", "whole", "sha", "anchors"])

    texts = rows.mapInArrow(measured, f"key {kind}, n_words bigint, whole bigint, sha binary, anchors array<bigint>").checkpoint()
    firsts = (texts.where(f"key IS NOT NULL AND n_words >= {window}").groupBy("whole").agg(F.min("key").alias("first")))

    lying = texts.where("key IS NOT NULL").select("whole", F.explode("anchors").alias("anchor"))
    shared = lying.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    wanted = (splittable_join(lying, shared.select("anchor"), ["anchor"], "left_semi").groupBy("whole")
              .agg(F.collect_set("anchor").alias("anchors"))
              .join(firsts, "whole").select(F.col("first").alias("key"), "whole", "anchors"))

    def chosen(batches):
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"))
            hashes, bounds = words.hashes(), words.bounds
            whole = range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
            same = pa.array(whole == batch.column("whole").to_numpy())
            yield batch.filter(same)

    candidates = (rows.join(wanted, "key")
                  .mapInArrow(chosen, f"key {kind}, text string, whole bigint, anchors array<bigint>").checkpoint())

    def windows(batches):
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                listed = batch.column("anchors")[i].values.to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(anchors(hashes[a:b], window), listed))
                found = range_hashes(hashes[a:b], at, at + window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("key")[i].as_py()] * len(at), batch.schema.field("key").type),
                     pa.array(at), pa.array(found)], names=["key", "at", "window"])

    lain = candidates.mapInArrow(windows, f"key {kind}, at bigint, window bigint")
    owners = (lain.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .where("first < last").select("window", "first"))
    cuts = (splittable_join(lain, owners, ["window"]).where("key > first").groupBy("key").agg(F.collect_set("at").alias("cuts")))

    def cut(batches):
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"))
            gone, digests = [], []
            for i, n in enumerate(np.diff(words.bounds)):
                edges = np.zeros(n + 1, np.int64)
                at = np.unique(batch.column("cuts")[i].values.to_numpy())
                edges[at] += 1
                edges[at + window] -= 1
                keep = np.cumsum(edges)[:-1] == 0
                gone.append(int(n - keep.sum()))
                digests.append(sha256(_joined(words, i, keep)).digest())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("whole"), pa.array(gone, pa.int64()),
                                              pa.array(digests, pa.binary())], names=["key", "whole", "gone", "left"])

    partly = (candidates.select("key", "text", "whole").join(cuts, "key")
              .mapInArrow(cut, f"key {kind}, whole bigint, gone bigint, left binary").dropDuplicates(["key", "whole"]))
    whole_copy = F.col("first") < F.col("key")
    return (texts.drop("anchors").join(firsts, "whole", "left").join(partly, ["key", "whole"], "left").select(
        F.col("key").alias(key), "n_words",
        F.when(whole_copy, F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole_copy, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.coalesce("left", "sha")))).alias("kept_sha256")))
