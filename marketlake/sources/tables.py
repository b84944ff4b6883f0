"""Table sinks: whole-table replacement, date-partitioned tables, keyed stores.

All writes go through Spark's file commit protocol, so a task lost mid-write
is retried. An overwrite removes the previous files first: after a stop, run
the job again. Nothing here deletes a path on its own: replacement is done by
Spark's overwrite modes on paths the caller names as table locations.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import ddl
from marketlake.sources.raw import source_exists

_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*\Z")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def partitioned_write(df: DataFrame, path: str, key: str) -> None:
    """Replace the whole table at ``path``, one folder per ``key`` value.

    Rows are hash-partitioned by the key into as many tasks as the cluster
    runs at once (an explicit count, so adaptive execution keeps it), so each
    folder gets one file and folders are written in parallel. Meant for
    tables with few rows per key (daily metrics); a NULL key lands in Spark's
    default partition folder and reads back as NULL.
    """
    (
        df.repartition(_parallelism(df.sparkSession), key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(key)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace the folders of the ``key`` values in ``df`` and leave all others as they are."""
    (
        df.repartition(_parallelism(df.sparkSession), key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def partitioned_scan(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a key-partitioned folder as one table, columns in ``schema`` order.

    The partition column is restored from the folder names with the type the
    schema declares, so a date key comes back as a date and the default
    partition folder as NULL. Without a schema, Spark infers the key's type
    from the folder names and appends the key as the last column.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(f.name for f in schema.fields))


def sorted_overwrite(df: DataFrame, path: str, order_col: str) -> None:
    """Replace a small keyed table with one file stored in ``order_col`` order.

    Only for tables bounded by their key (one row per day): the single output
    task holds as many rows as there are days.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(F.asc_nulls_last(order_col))
        .write.mode("overwrite")
        .parquet(path)
    )


def run_concurrently(writes, max_parallel: int = 8) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is a function that runs one job; they are submitted from
    driver threads so small tables share the executors instead of queueing
    behind each other. The first failure is raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    writes = list(writes)
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def warehouse_scan(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A schema-qualified warehouse table: from the catalog, or over JDBC.

    Over JDBC the table is read by one connection unless ``properties``
    carry Spark's partitioning options (``partitionColumn``, ``lowerBound``,
    ``upperBound``, ``numPartitions``).
    """
    if url is None:
        return spark.table(table)
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def row_counts(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, rows)`` for each named table, as one lazy DataFrame.

    Each count is a separate aggregate the optimizer answers from Parquet
    footers where it can; nothing is collected here.
    """
    schema = "table_name string, rows long"
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long")
        )
        out = one if out is None else out.unionByName(one)
    return out if out is not None else spark.createDataFrame([], schema)


PERIOD = "month_key"


def with_period(df: DataFrame, key: str = "date_key") -> DataFrame:
    """Add the storage partition column: the first day of ``key``'s month."""
    return df.withColumn(PERIOD, F.trunc(F.col(key), "MM"))


class TableStore:
    """Catalog tables of one namespace, stored as Parquet under one root folder.

    Tables are registered in Spark's catalog (``database.table``) over an
    explicit location, so they survive the session: a later run re-registers
    them and recovers their partitions.

    Keyed daily tables are stored partitioned by month (``month_key``): a
    daily metric table holds one row per day (or per day and seller), so a
    folder per day would mean thousands of tiny files, while a month folder
    stays a healthy size and still bounds what a one-day refresh rewrites.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_ident(database)} LOCATION {_sql_str(root)}"
        )

    def name(self, table: str) -> str:
        return f"{_ident(self.database)}.{_ident(table)}"

    def location(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def ensure(self, table: str, schema: T.StructType, partitioned: bool) -> None:
        """Create the table if absent; recover partitions written earlier."""
        cols = ddl(schema) + (f", {_ident(PERIOD)} date" if partitioned else "")
        part = f" PARTITIONED BY ({_ident(PERIOD)})" if partitioned else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) "
            f"USING parquet{part} LOCATION {_sql_str(self.location(table))}"
        )
        if partitioned:
            self._recover(table)

    def _recover(self, table: str) -> None:
        if source_exists(self.spark, self.location(table)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's rows, read by location, in the declared columns and types.

        A table that holds no rows yet (or has no folder) reads as empty.
        """
        if not source_exists(self.spark, self.location(table)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.location(table))
        return df.select(*(f.name for f in schema.fields))

    def replace_all(
        self, table: str, df: DataFrame, schema: T.StructType, key: str | None = "date_key"
    ) -> None:
        """Replace the whole table, so keys that no longer occur vanish."""
        data = df.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))
        if key is None:
            self.ensure(table, schema, False)
            parquet_overwrite(data, self.location(table))
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
            return
        self.ensure(table, schema, True)
        self._write_pending(table, None)
        self._write_months(with_period(data, key), self.location(table), "static")
        # External table: dropping the catalog entry keeps the files, and
        # re-creating it lists exactly the partitions now on disk.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.ensure(table, schema, True)

    def replace_days(
        self,
        table: str,
        df: DataFrame,
        schema: T.StructType,
        days: list,
        key: str = "date_key",
    ) -> None:
        """Replace exactly the rows of ``days`` with the rows of ``df`` for them.

        Only the months holding those days are rewritten: their other days'
        rows are read back, merged with the new rows and stored in a table of
        their own beside this one, then swapped in by a dynamic partition
        overwrite. That overwrite removes a month's files before it moves the
        new ones in. If it is stopped in between, the next replacement first
        repeats it from the stored rows, so no day is lost.

        A month left without rows is cleared by a static partition overwrite,
        so an emptied day disappears. Days outside ``days`` keep their rows
        unchanged. ``days`` is the caller's list of dates, so its size is known.
        One replacement of a table runs at a time.
        """
        wanted = sorted({str(d) for d in days})
        months = sorted({d[:7] + "-01" for d in wanted})
        self.ensure(table, schema, True)
        stored = T.StructType(schema.fields + [T.StructField(PERIOD, T.DateType())])
        self._finish_replacement(table, stored)
        cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        new = df.select(*cols).where(F.col(key).isin(wanted))
        if source_exists(self.spark, self.location(table)):
            kept = (
                self.spark.read.schema(stored)
                .parquet(self.location(table))
                .where(F.col(PERIOD).isin(months) & ~F.col(key).isin(wanted))
                .select(*cols)
            )
            new = kept.unionByName(new)
        self._write_pending(table, with_period(new, key))
        present = self._finish_replacement(table, stored)
        self._recover(table)
        no_rows = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_ident(f.name)}"
            for f in schema.fields
        )
        for m in sorted(set(months) - present):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} "
                f"PARTITION ({_ident(PERIOD)} = DATE {_sql_str(m)}) "
                f"SELECT {no_rows} WHERE 1 = 0"
            )

    def _write_months(self, df: DataFrame, path: str, mode: str) -> None:
        """Write rows by month; adaptive execution gives a large month several tasks."""
        (
            df.hint("rebalance", PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(PERIOD)
            .parquet(path)
        )

    def _pending(self, table: str) -> str:
        """Where the rows of a replacement lie until it is finished."""
        return os.path.join(self.root, f"{table}__pending")

    def _write_pending(self, table: str, rows: DataFrame | None) -> None:
        """Store the rows about to be swapped in, or note that there are none left."""
        path = self._pending(table)
        if rows is not None:
            parquet_overwrite(rows, path)
        elif source_exists(self.spark, path):
            parquet_overwrite(self.spark.createDataFrame([], f"{PERIOD} date"), path)

    def _finish_replacement(self, table: str, stored: T.StructType) -> set[str]:
        """Swap in the stored rows of a replacement, if any; returns their months.

        Rows whose own write was stopped don't count: the table is then untouched.
        """
        path = self._pending(table)
        if not source_exists(self.spark, os.path.join(path, "_SUCCESS")):
            return set()
        rows = self.spark.read.schema(stored).parquet(path)
        months = {str(r[0]) for r in rows.select(PERIOD).distinct().collect()}
        if months:
            self._write_months(rows, self.location(table), "dynamic")
            self._write_pending(table, None)
        return months


def materialize_snapshot(
    store: TableStore, table: str, df: DataFrame, order_col: str = "date"
) -> None:
    """Store a whole-history result as a catalog table, rebuilt in full.

    The table is replaced whole on every refresh and stored as one file in
    ``order_col`` order (NULL last); it must be small, one row per key.
    """
    store.ensure(table, df.schema, False)
    sorted_overwrite(df, store.location(table), order_col)
    store.spark.sql(f"REFRESH TABLE {store.name(table)}")


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
