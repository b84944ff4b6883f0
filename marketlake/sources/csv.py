"""CSV exports and imports that keep free text intact.

Review messages carry line breaks, carriage returns, quotes, commas,
semicolons and padding. The writer quotes values that need it and doubles
embedded quotes (RFC 4180), never trims, and writes NULL as an unquoted empty
field while an empty text is written as ``""``. The reader parses multi-line
records with the same conventions, so a write followed by a read returns the
same values.

Multi-line CSV cannot be split inside a file, so each file is read by one
task; write many moderate files (the writer keeps the DataFrame's
partitioning) rather than one huge one. Tables whose values hold no line
breaks can be read with ``multi_line=False``, which splits files of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark turns a parsed field into NULL when it equals ``nullValue``, quoted
# or not, and the parser yields the empty text both for an unquoted empty
# field and for ``""``. Reading with a marker the parser yields only for an
# unquoted empty field (a lone NUL character) keeps NULL and empty text apart.
_NULL_MARKER = "\u0000"


def csv_write(df: DataFrame, path: str) -> None:
    """Replace the CSV table at ``path`` with a header row.

    A value is quoted when it holds a quote, separator or line break, or is
    empty text (written ``""``); NULL is written as an empty unquoted field.
    A text that is a single NUL character would come back as NULL, so writing it
    fails with a message.
    """
    texts = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    kept = [
        F.when(df[f"`{name}`"] == _NULL_MARKER, F.raise_error(F.lit(f"{name}: a lone NUL character can't be written as CSV")))
        .otherwise(df[f"`{name}`"]).cast(texts[name]).alias(name)
        if name in texts else df[f"`{name}`"]
        for name in df.columns
    ]
    (
        df.select(*kept).write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV written by :func:`csv_write` (or any RFC 4180 CSV with a header).

    With ``schema`` the columns are taken as declared (by position, as CSV
    has no names in its data). Without it every column is read as text under
    its header name, so zip codes keep leading zeros; ``infer_types=True``
    instead lets Spark infer types, at the cost of an extra pass over the
    files, for sources nobody has declared yet.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("inferSchema", "true" if infer_types and schema is None else "false")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
