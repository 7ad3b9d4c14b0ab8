"""The lifestyle report as it stood at each month's end.

A month knows the rows loaded before the next one began.  The history is stored
as differences: in the month in which a record first counts, its group gains one;
when a correction replaces it, the old values leave their group and the new ones
join theirs.  Running sums of these few rows give every month's report, and a new
load adds the differences that it makes for the records it touches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct
from cohortlens.sources import snapshots
from cohortlens.sources.changes import unread

MEASURES = ["people", "bp_high", "blds_high", "liver_risk"]
REPORT = "month date, lifestyle_group string, people long, bp_high_pct double, blds_high_pct double, liver_risk_pct double"


def monthly_versions(checkups: DataFrame) -> DataFrame:
    """Per record and month of loading (UTC), the highest version loaded then, with
    what the report counts of it.  Copies fall away before the shuffle."""
    counted = F.struct("version", fx.lifestyle_group().alias("lifestyle_group"), F.lit(1).cast("long").alias("people"), *[
        (flag == 1).cast("long").alias(name) for flag, name in (
            (fx.bp_high_flag(), "bp_high"), (fx.blds_high_flag(), "blds_high"), (fx.liver_risk_flag(), "liver_risk"))])
    return checkups.groupBy("record_id", F.trunc(fx.utc_date("loaded_at"), "month").alias("month")).agg(
        F.max(counted).alias("latest"))


def differences(versions: DataFrame, sign: int = 1) -> DataFrame:
    """What the records add to and take from the groups, per month."""
    earlier = Window.partitionBy("record_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    steps = versions.withColumn("before", F.max("latest").over(earlier)).filter(
        "before is null or latest.version > before.version")

    def moved(row: str, factor: int) -> F.Column:
        return F.struct("month", F.col(f"{row}.lifestyle_group"), *[
            (F.col(f"{row}.{m}") * factor).alias(m) for m in MEASURES])

    return steps.select(F.inline(F.when(F.col("before").isNull(), F.array(moved("latest", sign))).otherwise(
        F.array(moved("latest", sign), moved("before", -sign))))).groupBy("month", "lifestyle_group").agg(
        *[F.sum(m).alias(m) for m in MEASURES])


def extend_history(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Add what the check-up table at ``table`` has gained since the last call to
    the history stored under ``root``, and return the monthly report.

    Only new files are read, and of the stored versions only those of records that
    they hold.  A late load changes the months it belongs to.  After known files have
    changed or gone, the history is built anew.
    """
    state = snapshots.latest(spark, root) or {"files": [], "versions": [], "differences": []}
    new = unread(spark, table, state["files"], root)
    if new is not None:
        if new.anew:
            state = {"versions": [], "differences": []}
        part = uuid.uuid4().hex
        versions, changes = os.path.join(root, "versions", part), os.path.join(root, "differences", part)
        monthly_versions(new.rows).write.parquet(versions)
        added = spark.read.parquet(versions)
        if state["versions"]:
            stored = spark.read.parquet(*state["versions"]).join(added.select("record_id").distinct(), "record_id", "left_semi")
            together = stored.unionByName(added).groupBy("record_id", "month").agg(F.max("latest").alias("latest"))
            before = stored.groupBy("record_id", "month").agg(F.max("latest").alias("latest"))
            made = differences(together).unionByName(differences(before, -1))
        else:
            made = differences(added)
        # At most one row per month and group.
        made.groupBy("month", "lifestyle_group").agg(*[F.sum(m).alias(m) for m in MEASURES]).coalesce(1).write.parquet(changes)
        span = added.agg(F.min("month"), F.max("month")).first()
        months = [str(m) for m in span if m is not None] + state.get("months", [])
        state = {"files": new.files, "versions": [*state["versions"], versions],
                 "differences": [*state["differences"], changes], "months": [min(months), max(months)] if months else []}
        snapshots.commit(spark, root, state)
    return _report(spark, state)


def _report(spark: SparkSession, state: dict) -> DataFrame:
    if not state["months"]:
        return spark.createDataFrame([], REPORT)
    changes = spark.read.parquet(*state["differences"])
    months = F.explode(F.expr("sequence(date '{}', date '{}', interval 1 month)".format(*state["months"])))
    grid = changes.select("lifestyle_group").distinct().select("lifestyle_group", months.alias("month"))
    so_far = Window.partitionBy("lifestyle_group").orderBy("month")
    totals = changes.groupBy("month", "lifestyle_group").agg(*[F.sum(m).alias(m) for m in MEASURES])
    known = grid.join(totals, ["month", "lifestyle_group"], "left").select(
        "month", "lifestyle_group", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES])
    return known.filter("people > 0").select("month", "lifestyle_group", "people", *[
        pct(F.when(F.col(m) > 0, F.col(m)), F.col("people")).alias(f"{m}_pct") for m in MEASURES[1:]])
