"""Catalog tables: register files in place, materialise results, load by name."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.schema import raw_struct


def qualified(name: str, database: str | None = None) -> str:
    return f"{database}.{name}" if database else name


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    source: str = "parquet",
    database: str | None = None,
    **options: str,
) -> DataFrame:
    """Register the files under ``path`` as table ``name``, replacing an old
    definition; the files stay where they are and are not read now."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source=source, schema=schema, **options)
    return spark.table(full)


def raw_file_table(spark: SparkSession, name: str, folder: str, database: str | None = None) -> DataFrame:
    """Register the headed CSV uploads anywhere under ``folder`` as table ``name``
    with the raw check-up columns, which apply by position.  The files stay where
    they landed; text keeps its white space, and empty fields are null."""
    return external_table(spark, name, folder, raw_struct(), "csv", database,
                          header="true", escape='"', recursiveFileLookup="true")


def materialize_table(df: DataFrame, name: str, path: str, database: str | None = None,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and register it as table ``name``,
    replacing the old table and its files; safe to rerun."""
    spark = df.sparkSession
    full = qualified(name, database)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    writer.saveAsTable(full)
    return spark.table(full)


def stored_folder(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> str:
    """The folder under ``folder`` that holds the stored table; built and written
    first if there is none.

    Each build writes a folder of its own, and only a finished one is read, so a
    build that stops half-way or runs twice does no harm.
    """
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS")
    files = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.globStatus(finished):
        build().write.parquet(os.path.join(folder, uuid.uuid4().hex))
    return files.globStatus(finished)[0].getPath().getParent().toString()


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """All columns of a catalog table (pruned to what the query uses)."""
    return spark.table(qualified(name, database))
