"""Match each case with the control of its group that is nearest in time.

A group can hold a third of all rows, so groups are not gathered.  Cases and
controls are sorted together by group and time and cut into ranges.  A running
window over each range finds the last control before every case, and one row per
range hands on what earlier ranges end with.  The same is done from the other end.

A person is no control of their own, so two controls are carried along: the last
one, and the last one of another person than that.  One of them always fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def _with_last_controls(rows: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Add ``last``, the last ``control`` up to each row, and ``other``, the last one of
    another person than that."""
    running = Window.partitionBy(*part).orderBy(*order)
    upto = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.last("control", ignorenulls=True).over(running.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("last", F.last("control", ignorenulls=True).over(upto)).withColumn("before", before).withColumn(
        "left_behind", F.when(F.col("control.person_id") != F.col("before.person_id"), F.col("before"))).withColumn(
        "other", F.last("left_behind", ignorenulls=True).over(upto)).drop("before", "left_behind")


def _last_before(cases: DataFrame, controls: DataFrame, group: list[str], sign: int) -> DataFrame:
    """``record_id`` of each case and its nearest ``match`` at the same time or
    earlier (``sign`` 1) or later (-1)."""
    spark = cases.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    control = F.struct("person_id", "time", "record_id")
    # At equal times cases come last, and the control with the smallest id just before them.
    at, rank = sign * F.col("time"), -F.col("record_id")
    columns = [*group, "record_id", "person_id", "time"]
    rows = controls.select(*columns, F.lit(False).alias("case")).union(cases.select(*columns, F.lit(True)))
    order = ["at", "case", "rank"]
    # Only the plain columns are moved and stored; the others follow from them.
    ranged = rows.repartitionByRange(ranges, *group, at, "case", rank).withColumn("range", F.spark_partition_id()) \
        .checkpoint().withColumns({"at": at, "rank": rank, "control": F.when(~F.col("case"), control)})
    found = _with_last_controls(ranged, ["range", *group], order)

    # What each range ends with, and a row that asks what came before it.
    ends = found.groupBy("range", *group).agg(F.max_by(F.struct("other", "last"), F.struct(*order)).alias("end"))
    steps = ends.select("range", *group, F.posexplode(F.array(F.lit(None), F.col("end.other"), F.col("end.last"))).alias("step", "control"))
    earlier = _with_last_controls(steps.filter("step = 0 or control is not null"), group, ["range", "step"]).filter(
        "step = 0").select("range", *group, F.col("last").alias("earlier_last"), F.col("other").alias("earlier_other"))

    def fitting(column: str) -> Column:
        return F.when(F.col(f"{column}.person_id") != F.col("person_id"), F.col(column))

    # One row per range and group in it.
    return found.filter("case").join(F.broadcast(earlier), ["range", *group]).select("record_id", "time", F.coalesce(
        *[fitting(c) for c in ("last", "other", "earlier_last", "earlier_other")]).alias("match"))


def nearest_controls(cases: DataFrame, controls: DataFrame, group: list[str]) -> DataFrame:
    """``record_id`` of every case and ``control_record_id``, the control of the same
    ``group`` and another person whose ``time`` (a whole number) is nearest; ties go
    to the smallest id, and a case without any gets null.

    Both tables have ``record_id``, ``person_id``, ``time`` and the ``group`` columns,
    none of them null.  A control may serve several cases.
    """
    ensure_checkpoint_dir(cases.sparkSession)
    # At one time, the first records of two people are enough for any case.
    people = controls.groupBy(*group, "time", "person_id").agg(F.min("record_id").alias("record_id"))
    first = F.row_number().over(Window.partitionBy(*group, "time").orderBy("record_id"))
    few = people.withColumn("first", first).filter("first <= 2").drop("first")
    both = _last_before(cases, few, group, 1).union(_last_before(cases, few, group, -1))
    distance = F.abs(F.col("match.time") - F.col("time"))
    nearest = F.min(F.when(F.col("match").isNotNull(), F.struct(distance.alias("distance"), F.col("match.record_id").alias("record_id"))))
    return both.groupBy("record_id").agg(nearest.alias("nearest")).select(
        "record_id", F.col("nearest.record_id").alias("control_record_id"))
