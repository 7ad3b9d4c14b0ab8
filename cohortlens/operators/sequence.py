"""Pair each row with the next row of its group, without hot-group tasks.

A plain ``lead()`` over ``Window.partitionBy(group)`` sends a whole group
to one task; a person, record or file holding a large share of all rows
would then be processed by a single core.  This operator instead

1. range-partitions the rows on (group, order...) - the sampled range
   bounds split a hot group over as many partitions as its size needs -
   and sorts each partition;
2. numbers the rows (partition id and a per-partition counter) and
   checkpoints that narrow table to the shared checkpoint folder, which
   fixes the numbering for every later branch and cuts the lineage;
3. takes ``lead()`` within each range partition (partitions are balanced,
   so no task is hot);
4. links the last row of each partition to the first row of the next
   non-empty partition through a table with one row per partition, which
   is bounded by the partition count and therefore safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def next_in_order(
    df: DataFrame,
    group: str,
    order: list[str],
    carry: list[str],
    partitions: int | None = None,
    checkpoint: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` that have a successor in their ``group``, with it.

    The order within a group is given by ``order``, which together with
    ``group`` must be unique.  Returns ``group``, ``carry`` columns of the
    row and ``next_<c>`` for each carry column of its successor, and the ``keep``
    columns of the row alone.  Rows with a null group are ignored.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    cols = list(dict.fromkeys([group, *order, *carry, *keep]))
    seqd = (
        df.filter(F.col(group).isNotNull())
        .select(*cols)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    if checkpoint:
        ensure_checkpoint_dir(spark)
        seqd = seqd.checkpoint(eager=True)

    w = Window.partitionBy("_pid").orderBy("_seq")
    nxt = [F.lead(F.col(c)).over(w).alias(f"next_{c}") for c in [group, *carry]]
    inner = seqd.select(*cols, "_pid", "_seq", *nxt)

    # One row per non-empty partition: its first row, keyed by the id of the
    # previous non-empty partition.
    firsts = seqd.groupBy("_pid").agg(
        F.min_by(F.struct(*[F.col(c).alias(f"next_{c}") for c in [group, *carry]]), F.col("_seq"))
        .alias("_first")
    )
    firsts = firsts.withColumn("_prev_pid", F.lag("_pid").over(Window.orderBy("_pid")))
    links = firsts.filter(F.col("_prev_pid").isNotNull()).select(
        F.col("_prev_pid").alias("_pid"), "_first")

    joined = inner.join(F.broadcast(links), "_pid", "left")
    last = F.col(f"next_{group}").isNull()
    out = [F.col(c) for c in cols]
    for c in [group, *carry]:
        out.append(F.when(last, F.col(f"_first.next_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}"))
    paired = joined.select(*out)
    return paired.filter(F.col(f"next_{group}") == F.col(group)).drop(f"next_{group}")


def running_totals(df: DataFrame, group: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` with a non-null ``group``, with the sum of each of ``totals`` over the
    row and those before it in its group.  ``order`` and ``group`` together must be unique.

    Rows are cut into ranges as in :func:`next_in_order`.  Only the last group of a range
    can go on in the next, so one row per range carries the sums over.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.filter(F.col(group).isNotNull()).withColumns(totals).repartitionByRange(n, group, *order).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("_range").agg(F.min(group).alias("first"), F.max(group).alias("last"))
    carried = ranged.join(F.broadcast(ends.select("_range", F.col("last").alias(group))), ["_range", group]).groupBy(
        "_range", group).agg(*[F.sum(c).alias(c) for c in totals])
    asking = ends.select("_range", F.col("first").alias(group), *[F.lit(None).alias(c) for c in totals], F.lit(True).alias("asks"))
    earlier = Window.partitionBy(group).orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    before = carried.withColumn("asks", F.lit(False)).union(asking).select(
        "_range", group, "asks", *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in totals]).filter("asks").drop("asks")
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.select("*", *[F.sum(c).over(within).alias(f"_within_{c}") for c in totals]).join(
        F.broadcast(before), ["_range", group], "left").select(
        *df.columns, *[(F.col(f"_within_{c}") + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in totals])
