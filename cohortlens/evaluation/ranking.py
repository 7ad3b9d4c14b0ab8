"""How well scores rank positive rows above negative ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def ranking_quality(scored: DataFrame, score: str = "probability_high_risk", label: str = "label") -> DataFrame:
    """One row: ``positives``, ``negatives`` and ``ranking``, the share of pairs of
    one of each in which the positive row has the higher score; ties count half.

    Exact, and without comparing pairs: the rows are counted per score, and each
    score's positives beat the negatives of all lower scores.  Ranges of scores are
    added up separately, so no task sees them all.  Rows with a null score or
    label are left out; ``ranking`` is null when one kind of row is missing.
    """
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # The stored rows fix which range each score is in.
    ranged = counts.repartitionByRange(ranges, "score").withColumn("range", F.spark_partition_id()).checkpoint()
    lower = Window.unboundedPreceding, -1
    sizes = ranged.groupBy("range").agg(F.sum("neg").alias("neg")).select(
        "range", F.coalesce(F.sum("neg").over(Window.orderBy("range").rowsBetween(*lower)), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("neg").over(Window.partitionBy("range").orderBy("score").rowsBetween(*lower)), F.lit(0))
    # One row per range, so the broadcast is bounded by the number of partitions.
    beaten = ranged.withColumn("within", within).join(F.broadcast(sizes), "range").select(
        "pos", "neg", (F.col("within") + F.col("before")).alias("below"))
    twice = F.col("pos").cast("decimal(19,0)") * (2 * F.col("below") + F.col("neg")).cast("decimal(19,0)")
    total = beaten.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                       F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"), F.sum(twice).cast("double").alias("twice"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return total.select("positives", "negatives", F.try_divide(F.col("twice"), 2 * pairs).alias("ranking"))
