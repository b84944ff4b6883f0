"""The operators applied to whole tables of a folder, with compact results.

Each function takes ``(spark, source_dir)``, reads ``<table>.parquet`` there and
returns one row per document or page. Long results such as texts and token ids
are given as hashes.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_pairs import encode_texts
from marketlake.llm.exact_duplicates import exact_duplicates
from marketlake.llm.joins import splittable_join
from marketlake.llm.language_model import score_texts
from marketlake.llm.main_text import extract_main_text
from marketlake.llm.mixing import mix_sources
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.quality_classifier import score_quality
from marketlake.llm.quality_rules import COUNTS, judge_quality
from marketlake.llm.repeated_passages import remove_repeated
from marketlake.llm.vector_codes import compress_vectors
from marketlake.llm.vectors import on_grid
from marketlake.llm.web_archives import archived_pages, read_archives, write_archives
from marketlake.llm.whitening import whiten
from marketlake.session import run_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents at least 85% similar in shingles of five words."""
    return near_duplicates(table(spark, source_dir, "documents"), threshold=85)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with hashes of their ids and of the decoded bytes."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, ranks_file(), decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    judged = judge_quality(table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "character_distance", "word_distance")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts, the row with the largest id staying."""
    found = exact_duplicates(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources at weights 3, 1 and 2 in turn takes of each document."""
    return mix_sources(table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = extract_main_text(table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _remainder(of: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from four fifths of the labels."""
    scored = score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"),
                           learn=_remainder(5) != 0)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from nine tenths of them."""
    scored = score_texts(table(spark, source_dir, "documents"), learn=_remainder(10) != 0)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all documents lose and keep when passages of 50 repeated words go."""
    return remove_repeated(table(spark, source_dir, "documents"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All complete embeddings on their 16 leading components, each with variance 1."""
    return whiten(on_grid(table(spark, source_dir, "embeddings"), "embedding", steps=64, origin=1_000_000))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All complete embeddings as codes of four bytes, with their errors, also summed per label."""
    vectors = on_grid(table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding"),
                      "embedding", steps=1024)
    codes, books = compress_vectors(vectors)
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return splittable_join(codes, per_label, ["label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"))


def archive_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with sizes and digests of their payloads."""
    files = write_archives(table(spark, source_dir, "pages"), run_folder(spark, "archives"))
    return archived_pages(read_archives(files)).drop("url")
