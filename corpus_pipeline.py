"""Turns raw documents into token ids for training.

Each stage is a function of ``(spark, docs, source_dir)``. ``run`` applies the
stages in order to the documents of a folder; the result of each is written
below the session's checkpoint folder and read again, so a stage never repeats
the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_pairs import encode_texts
from marketlake.llm.exact_duplicates import exact_duplicates
from marketlake.llm.mixing import mix_sources
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.quality_rules import judge_quality
from marketlake.llm.queries import ranks_file
from marketlake.session import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that is 80% similar or more."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources come near their target shares.

    A document comes as often as the mix takes its words, to the nearest whole.
    Rows that repeat an id, or have none, each come as often as they do on average.
    A document without words takes nothing from any share, and comes once.
    """
    taken = (mix_sources(docs).groupBy(F.col("doc_id").alias("id"))
             .agg(F.coalesce(F.round(F.try_divide(F.sum("taken"), F.sum("size"))), F.lit(1)).cast("int").alias("times"))
             .where("times > 0"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"]))
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "times")))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turns the texts into token ids."""
    return encode_texts(docs, ranks_file()).withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
