"""Intermediate tables that cut lineage and take little room."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import run_folder


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet below the session's checkpoint folder and read back.

    Survives lost executors as a checkpoint does, but is compressed column by column.
    """
    path = run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
