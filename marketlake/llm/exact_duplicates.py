"""Documents whose texts are equal, found by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.joins import splittable_join
from marketlake.session import workspace

#: Characters of a text that the second level looks at.
PREFIX = 256


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Marks each group of equal texts and the row of it that stays.

    Returns every row and column of ``docs`` with ``text_sha256`` (lowercase hex
    over the UTF-8 text), ``keep_id`` (the group's largest ``key``),
    ``group_size`` (its rows) and ``kept`` (whether the row has that key); these
    replace columns of the same names. A missing text counts as empty.

    Texts are grouped by length, then by a hash of their first characters, and
    only what still has company is grouped by the hash of the full text. These
    levels work on a few numbers per document: texts are read, never shuffled,
    unless the caller asks for the text column in the result. Groups are
    counted where they lie before they are shuffled, and every row is matched to
    its group by a join that Spark can split, so a group may be of any size.

    Rows that repeat the kept key with the same text are all kept, and so is a
    group whose keys are all NULL.
    """
    workspace(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept") if key != "keep_id" else docs
    marked = docs.withColumn("text_sha256", F.sha2(content, 256))
    rows = marked.select(
        F.col(key).alias("row_key"), F.octet_length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, PREFIX)).alias("prefix"),
        F.unhex("text_sha256").alias("full")).checkpoint()

    by_length = _with_company(rows, ["length"])
    by_prefix = _with_company(by_length, ["length", "prefix"])
    groups = (by_prefix.groupBy("full").agg(F.max("row_key").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.lower(F.hex("full")).alias("text_sha256"), "keep_id", "group_size"))

    found = marked.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col(key)).otherwise(F.col("keep_id"))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns], "text_sha256", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(key) == keep, keep.isNull()).alias("kept"))


def _with_company(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that share their keys with another row."""
    shared = rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
    return splittable_join(rows, shared.select(*keys), keys, "left_semi")
