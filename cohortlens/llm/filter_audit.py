"""What each document filter removes, in every order that the filters can run in.

Documents stream in as micro-batches of files.  A filter for repeated texts
depends on the whole table: a text's first document is the one with the smallest
id, and a later batch may bring a smaller one.  The stream therefore keeps, for
every text, the smallest id so far and which counter its document stands in.
When a smaller id arrives, it takes the document that was first out of its
counter and counts it as a repeat.

Both the first documents and the counter changes are stored per micro-batch.  A
batch that runs again after a stop overwrites its own folders and reads only
those of earlier batches, so nothing is lost or counted twice.
"""

from __future__ import annotations

import itertools
import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRSTS = "text binary, mask int, first struct<id: bigint, part: string, good: int, toxic: int>, batch int"
COUNTS = "part string, mask int, good int, toxic int, documents long, batch int"
SPACES = "\t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Filters:
    """Named conditions over ``text`` under which a filter removes a document,
    and the name of the filter that removes repeated texts.  Every order of the
    filters is reported, so keep to seven or fewer."""

    rules: dict[str, Column]
    repeats: str

    @property
    def names(self) -> list[str]:
        return [*self.rules, self.repeats]

    def failed(self) -> Column:
        """One bit for each of the rules that the text fails."""
        return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(self.rules.values())), F.lit(0))


def text_filters() -> Filters:
    """A: under 50 words.  B: under 65% of the words are distinct.  C: over 5% of
    the characters are capitals A-Z.  D: holds one of ``#$%&*|``.  E: repeats the
    text of a document with a smaller id."""
    words = F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return Filters({
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }, "E")


def count_stream(documents: DataFrame, labels: DataFrame, filters: Filters, store: str) -> None:
    """Take in all files that the stream ``documents`` finds now, and keep the
    counters in the shared folder ``store`` current; a later call goes on with
    new files.

    ``documents`` has ``doc_id``, ``text`` and ``source``; a null text counts as
    empty, a null source as the empty part.  A null id comes after all others.
    Of rows that share text and id, one counts as first and the others as
    repeats.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document
    counts as good or toxic if any of its rows says 1.
    """
    marked = labels.filter("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    repeat = 1 << len(filters.rules)

    def take_in(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        narrow = batch.select(
            F.col("doc_id").cast("long").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
            F.coalesce("text", F.lit("")).alias("text")).select(
            "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), filters.failed().alias("mask"))
        # Copies of a text collapse before the shuffle, so a frequent one is no hot key.
        texts = narrow.join(marked, "id", "left").fillna(0, ["good", "toxic"]).groupBy(
            F.col("digest").alias("text"), "mask", "part", "good", "toxic").agg(
            F.min(F.coalesce("id", F.lit(2**63 - 1))).alias("id"), F.count(F.lit(1)).alias("documents"))
        texts.write.mode("overwrite").parquet(f"{store}/texts/batch={number}")
        texts = spark.read.schema(texts.schema).parquet(f"{store}/texts/batch={number}")

        new = texts.groupBy("text", "mask").agg(F.min(F.struct("id", "part", "good", "toxic")).alias("first"))
        known = _batches(spark, f"{store}/firsts", FIRSTS, number).groupBy("text").agg(F.min("first").alias("before"))
        new.join(known, "text", "left").filter("before is null or first < before").write.mode("overwrite").parquet(
            f"{store}/firsts/batch={number}")
        moved = spark.read.schema(FIRSTS.replace(", batch int", ", before struct<id: bigint, part: string, good: int, toxic: int>")) \
            .parquet(f"{store}/firsts/batch={number}")

        def change(document: str, mask: Column, documents: int) -> Column:
            return F.struct(F.col(f"{document}.part"), mask.alias("mask"), F.col(f"{document}.good"),
                            F.col(f"{document}.toxic"), F.lit(documents).cast("long").alias("documents"))

        unique, repeated = F.col("mask"), F.col("mask") + repeat
        arrived = [change("first", repeated, -1), change("first", unique, 1)]
        retracted = [change("before", unique, -1), change("before", repeated, 1)]
        moves = moved.select(F.inline(F.when(F.col("before").isNull(), F.array(*arrived)).otherwise(
            F.array(*arrived, *retracted))))
        texts.select("part", repeated.alias("mask"), "good", "toxic", "documents").unionByName(moves).groupBy(
            "part", "mask", "good", "toxic").agg(F.sum("documents").alias("documents")).write.mode(
            "overwrite").parquet(f"{store}/counts/batch={number}")

    documents.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{store}/progress").trigger(
        availableNow=True).start().awaitTermination()


def _batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """What the micro-batches stored, or only those before batch ``before``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if before is None else rows.filter(F.col("batch") < before)


def interactions(spark: SparkSession, store: str, filters: Filters) -> DataFrame:
    """One row per part, order of the filters and step, from the counters in
    ``store``; an empty table has no parts.

    ``filter_order`` names the filters in turn and ``step`` the place of this one.
    Document counts: ``kept`` after the step, ``removed`` by it, ``redundant``
    (the filter would remove them, but an earlier one did), ``unique_fails`` (only
    this filter removes them, in any order), ``good_lost`` and ``toxic_lost``
    (removed good and toxic ones), and ``shapley``: what the filter removes,
    summed over all orders.
    """
    size = len(filters.names)
    # A step depends only on its filter and on which filters ran before it.
    steps = [(1 << i, before) for i in range(size) for before in range(1 << size) if not before >> i & 1]
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("earlier")) for f, b in steps]))
    masks = _batches(spark, os.path.join(store, "counts"), COUNTS).groupBy("part", "mask").agg(
        F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("good")).alias("good"),
        F.sum(F.col("documents") * F.col("toxic")).alias("toxic")).select("*", each.alias("step")).select("*", "step.*")
    fails = F.col("mask").bitwiseAND(F.col("filter")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    counted = masks.groupBy("part", "filter", "earlier").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    orders = [("".join(filters.names[i] for i in order), place + 1, 1 << i, sum(1 << j for j in order[:place]))
              for order in itertools.permutations(range(size)) for place, i in enumerate(order)]
    # Bounded by the number of filters: 600 rows for five.
    orders = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, filter int, earlier int"))
    # So many orders run just these filters earlier.
    times = F.element_at(F.array(*[F.lit(math.factorial(i) * math.factorial(size - 1 - i)) for i in range(size)]),
                         F.bit_count("earlier") + 1)
    shapley = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * times).alias("shapley"))
    return counted.join(shapley, ["part", "filter"]).join(orders, ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
