"""Running totals over a global order, without a single-task window.

``sum() over (order by ...)`` sends every row to one task.  Here the rows
are range-partitioned on the order, each partition adds up its own rows, and
a table with one row per partition supplies what came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``df`` with one column per entry of ``totals`` (new name -> summed
    column): the sum over all rows that come earlier in ``order``.

    Also adds ``row_key``, a unique id that ascends with the order.  Rows that
    tie on ``order`` keep one fixed order among themselves.  The ordered rows
    are checkpointed, so every later read sees the same numbering.  Keep
    ``df`` narrow: all its columns are written once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("row_key", F.monotonically_increasing_id())
        .checkpoint()
    )
    earlier = Window.partitionBy("_part").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{name}") for name, c in totals.items()])
    # One row per partition, so this window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("_part", *[
        F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_base_{name}") for name in totals])
    summed = ranged.withColumns({
        name: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for name, c in totals.items()})
    return summed.join(F.broadcast(bases), "_part").withColumns({
        name: F.col(name) + F.col(f"_base_{name}") for name in totals
    }).drop("_part", *[f"_base_{name}" for name in totals])
