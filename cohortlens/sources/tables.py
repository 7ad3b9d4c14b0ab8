"""Load the check-up tables from a folder of Parquet files.

Readers return lazy DataFrames: Catalyst prunes columns and pushes
filters into the Parquet scan, so a report that needs three columns
reads three columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("checkups", "centers", "checkup_lines", "upload_files")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def checkups(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded check-up rows: every version and every repeat."""
    return read_table(spark, folder, "checkups")


def centers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "centers")


def checkup_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkup_lines")


def upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")
