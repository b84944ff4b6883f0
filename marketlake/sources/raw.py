"""Readers for the raw marketplace exports.

Sources arrive as Parquet (typed by their writer) or CSV (text). Either way the
known columns are cast by name to their declared types and any extra column
passes through untouched, so a new field in an export never breaks ingest and
never disappears from silver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import RAW_SCHEMAS


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw export inside a source folder."""
    return os.path.join(source_dir, f"{table}.{fmt}")


#: The column that keeps texts which don't fit their declared types.
UNREAD = "unread_values"

#: Holds all decimals of a text, to tell whether a narrower type rounded it.
WIDEST_DECIMAL = T.DecimalType(38, 18)

#: Exports with text that people typed, which may hold line breaks.
FREE_TEXT_TABLES = ("order_reviews", "customers", "sellers", "geolocation")


def apply_declared_types(
    df: DataFrame, schema: T.StructType, keep_unread: bool = False
) -> DataFrame:
    """Cast the declared columns by name; keep column order and extra columns.

    A declared column missing from the input is added as a typed NULL so that
    downstream code sees one stable shape. Casts use ``try_cast``: a value
    that does not fit becomes NULL instead of failing the whole load. With
    ``keep_unread``, tables that come with texts for other types get the column
    ``unread_values``, which maps column names to the texts that did not fit and
    is NULL where all did. A number with more decimals than declared is rounded,
    and its text kept there too.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    fields = {f.name: f.dataType for f in df.schema.fields}
    if all(fields.get(n) == t for n, t in declared.items()):
        return df
    present = set(df.columns)
    cols, unread = [], []
    for name in df.columns:
        want = declared.get(name)
        if want is None or fields[name] == want:
            cols.append(df[name])
        else:
            read = df[name].try_cast(want)
            cols.append(read.alias(name))
            if fields[name] == T.StringType():
                lost = df[name].isNotNull() & read.isNull()
                if isinstance(want, T.DecimalType):
                    lost = lost | F.coalesce(df[name].try_cast(WIDEST_DECIMAL) != read, F.lit(False))
                unread.append(F.when(lost, F.struct(F.lit(name).alias("column"), df[name].alias("text"))))
    for name, want in declared.items():
        if name not in present:
            cols.append(F.lit(None).cast(want).alias(name))
    if keep_unread and unread and UNREAD not in present:
        found = F.filter(F.array(*unread), lambda entry: entry.isNotNull())
        cols.append(F.when(F.size(found) > 0, F.map_from_entries(found)).alias(UNREAD))
    return df.select(*cols)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; schema comes from the file footers."""
    return spark.read.parquet(path)


def read_source(
    spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet", keep_unread: bool = False
) -> DataFrame:
    """One raw export with its declared column types applied by name."""
    path = source_path(source_dir, table, fmt)
    if fmt == "parquet":
        df = parquet_scan(spark, path)
    elif fmt == "csv":
        from marketlake.sources.csv import csv_scan

        df = csv_scan(spark, path, multi_line=table in FREE_TEXT_TABLES)
    else:
        raise ValueError(f"unsupported source format: {fmt}")
    return apply_declared_types(df, RAW_SCHEMAS[table], keep_unread)


def source_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to.

    Uses the Hadoop file system of the session; where the session gives no
    such access (a Spark Connect client), listing the path through a file
    source answers the same question.
    """
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        return _listable(spark, path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _listable(spark: SparkSession, path: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except AnalysisException:
        return False


class Sources:
    """Lazily read raw tables of one source folder, by table name."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def __getitem__(self, table: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, table, self.fmt)

    def exists(self, table: str) -> bool:
        return source_exists(self.spark, source_path(self.source_dir, table, self.fmt))
