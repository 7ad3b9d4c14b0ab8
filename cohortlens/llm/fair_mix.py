"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order.  A document
leaves its queue at the virtual time (words of its source up to and including
it) / (the source's target), so at any virtual time all sources have been
served in proportion to their targets.  Sorting all documents by that time and
cutting where the total budget is reached gives the mix.  A source whose
target exceeds its size queues up again, up to ``max_passes`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, and
    ``source_start``, the words of the sources before it.

    Sources in code-point order (null last) take the weights in turn and share
    the total size.  A target stops at ``max_passes`` times the source's size;
    what is left over goes to the other sources by weight.  With sources
    ordered by size per weight, the capped ones come first, and the rest share
    the remainder in proportion to their weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("source_start"),
        F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1)
                     .cast("int")).alias("weight"),
    ).withColumn("most", F.col("source_size") * max_passes)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(capped), F.lit(0))) \
        / F.sum("weight").over(rest)
    # The level of the first source that is not capped holds for all after it.
    shared = named.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything))
    return shared.select(
        "source", "source_size", "source_start",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = 3, seed: int = 7) -> DataFrame:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) to the weights.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` (times the mix takes the document)
    and ``taken`` (``copies * size``).  The budget is the total size of all
    documents.  Null and empty texts have size 0 and are taken with their
    place in the queue; repeated rows queue separately; an empty table gives
    an empty result.  The shuffle depends on ``doc_id`` and ``seed`` only, so
    reruns agree.
    """
    sizes = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.col("source").isNull().alias("unnamed"),
    )
    queued = running_totals(sizes, ["unnamed", "source", "draw", "doc_id"], {"before": "size"})
    targets = source_targets(queued, weights, max_passes)
    # One row per source; adaptive execution broadcasts it when it is small.
    targets = targets.withColumnRenamed("source", "_name")
    rows = queued.join(targets, F.col("source").eqNullSafe(F.col("_name"))).select(
        "row_key", "doc_id", "source", "size", "source_size", "target",
        (F.col("before") - F.col("source_start")).alias("before"))
    passes = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))).withColumn(
        "start", F.col("before") + F.col("pass") * F.col("source_size"))
    # By virtual time 1 the budget is spent: later starts can never be taken.
    waiting = passes.filter((F.col("start") < F.col("target")) | ((F.col("size") == 0) & (F.col("pass") == 0))).select(
        "row_key", "pass", "size",
        F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target"))
        .otherwise(F.lit(0.0)).alias("finish")).withColumnRenamed("row_key", "queue_key")
    served = running_totals(waiting, ["finish", "queue_key", "pass"], {"spent": "size"})
    budget = queued.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    taken = served.filter(F.col("spent") + F.col("size") <= budget) \
        .groupBy("queue_key").agg(F.count("*").alias("copies"))
    return rows.join(taken, rows["row_key"] == taken["queue_key"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"),
        (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"))
