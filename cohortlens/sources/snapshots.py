"""One commit point for several stored tables.

A job that renews several tables writes each one to a new folder and then
commits the list of folders.  Readers follow the newest finished commit, so they
see all new tables or none, and a job that stops before its commit has changed
nothing.  One job at a time may commit to a place.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession


def _numbers(spark: SparkSession, root: str) -> list[int]:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "commits"), "*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName()) for f in found)


def latest(spark: SparkSession, root: str) -> dict | None:
    """What the newest commit holds, or None before the first."""
    numbers = _numbers(spark, root)
    if not numbers:
        return None
    return json.loads(spark.read.parquet(os.path.join(root, "commits", str(numbers[-1]))).first().content)


def commit(spark: SparkSession, root: str, content: dict) -> None:
    """Make ``content`` (folders and whatever else describes the tables) the newest commit."""
    number = max(_numbers(spark, root), default=-1) + 1
    # An unfinished commit of the same number is of no use to anyone.
    spark.createDataFrame([(json.dumps(content),)], "content string").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "commits", str(number)))
