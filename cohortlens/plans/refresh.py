"""Bring the cohort up to date in one run: uploads, clean table, report.

The clean table consists of a part derived from the loaded check-ups and of one
part per batch of new uploads.  A run derives only the parts it lacks, and a
single commit makes them and the report read from them the present state.  A run
that stops anywhere is made good by the next one.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.current import clean_from_raw
from cohortlens.operators.summaries import group_prevalence, sort_report
from cohortlens.schema import CLEAN_TABLE_COLUMNS
from cohortlens.sources import snapshots
from cohortlens.sources.export import csv_export


def cohort_table(spark: SparkSession, state: dict) -> DataFrame:
    """The stored clean table of a committed ``state``.  Rows of new uploads have
    ``file_id`` and ``line_no``; they have no record_id yet."""
    columns = [c for c in CLEAN_TABLE_COLUMNS if c != "record_id"]
    loaded = spark.read.parquet(state["checkups"]).select(
        "record_id", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), *columns)
    new = [spark.read.parquet(part).select(F.lit(None).cast("long").alias("record_id"), "file_id", "line_no", *columns)
           for part in state["uploads"]]
    return reduce(DataFrame.unionByName, new, loaded)


def lifestyle_report(cohort: DataFrame) -> DataFrame:
    """Per lifestyle group: people, how many of them are new, risk shares and mean BMI."""
    return group_prevalence(cohort, count_name="people", extra=[
        F.count("file_id").alias("new_people"), F.avg("bmi").alias("avg_bmi")]).select(
        "lifestyle_group", "people", "new_people", "bp_high_pct", "blds_high_pct", "liver_risk_pct", "avg_bmi")


def refresh_cohort(spark: SparkSession, clean_folder: str, checkups: DataFrame, ingested: DataFrame, root: str,
                   out_dir: str) -> DataFrame:
    """Commit the present state of the cohort under ``root`` and return its
    lifestyle report, which is also exported to ``out_dir``.

    ``clean_folder`` holds the clean table of ``checkups``, and ``ingested`` the rows
    of new uploads with their ``batch``.  An upload that has meanwhile come into
    ``checkups`` is no longer new.  Without anything new, the last state stays.
    """
    last = snapshots.latest(spark, root)
    counts = ingested.agg(F.max("batch"), F.count(F.lit(1))).first()
    seen = {"checkups": clean_folder, "last_batch": counts[0], "rows": counts[1]}
    if last is None or any(last[k] != v for k, v in seen.items()):
        state = seen | {"uploads": _upload_parts(spark, last, clean_folder, checkups, ingested, root, counts[1]),
                        "report": os.path.join(root, "reports", uuid.uuid4().hex)}
        lifestyle_report(cohort_table(spark, state)).coalesce(1).write.parquet(state["report"])
        snapshots.commit(spark, root, state)
        last = state
    report = spark.read.parquet(last["report"])
    csv_export(sort_report(report, "lifestyle_group", one_task=True), os.path.join(out_dir, "lifestyle_report"), single_file=True)
    return report


def _upload_parts(spark: SparkSession, last: dict | None, clean_folder: str, checkups: DataFrame, ingested: DataFrame,
                  root: str, rows: int) -> list[str]:
    """Folders with the clean rows of all new uploads.  The stored ones stay if only
    new uploads came; else, as when an upload has grown, all are derived again."""
    kept: list[str] = []
    if last is not None and last["checkups"] == clean_folder and last["last_batch"] is not None:
        later = ingested.filter(F.col("batch") > last["last_batch"])
        if last["rows"] + later.count() == rows:
            kept, ingested = last["uploads"], later
    if not kept:
        ingested = ingested.join(checkups.select("file_id").distinct(), "file_id", "left_anti")
    part = os.path.join(root, "uploads", uuid.uuid4().hex)
    derived = clean_from_raw(ingested.withColumn("record_id", F.lit(None).cast("long")), keep=["file_id", "line_no"])
    derived.drop("record_id").write.parquet(part)
    return [*kept, part]
