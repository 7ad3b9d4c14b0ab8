"""One extract of current records per screening center and exam year.

Each extract is a folder of its own, ``center_id=<id>/exam_year=<year>``, so a
center can be given its folders alone and reading one opens no other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import features as fx

KEYS = ["center_id", "exam_year"]


def store_extracts(clean: DataFrame, path: str) -> None:
    """Replace all extracts under ``path`` by those of ``clean``, the clean table
    with its load columns; extracts without records go.  Records without an exam
    time have the null year."""
    rows = clean.withColumn("exam_year", F.year(fx.utc_date("exam_ts")))
    # Keeps small extracts in one file and deals a large center's to several tasks.
    rows.hint("rebalance", *KEYS).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *KEYS).parquet(path)


def read_extracts(spark: SparkSession, path: str, clean: DataFrame) -> DataFrame:
    """All extracts under ``path``, with the columns of ``clean``.  A filter on
    center and year opens only the folders that it names."""
    return spark.read.schema(T.StructType([*clean.schema.fields, T.StructField("exam_year", T.IntegerType())])).parquet(path)


def describe_extracts(extracts: DataFrame) -> DataFrame:
    """Records, distinct persons and corrected records of every extract."""
    return extracts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("person_id").alias("persons"),
        F.count_if(F.col("version") > 1).alias("corrected_records"))
