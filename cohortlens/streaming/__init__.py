"""Structured Streaming versions of the live reports.

Check-ups arrive as a stream in load order, corrections included.  A
report that must count each record once, in its latest version, keeps the
latest version of every record as streaming-aggregation state:
``groupBy(record_id).agg(max(struct(version, values...)))``.  The
aggregation runs in the JVM with partial aggregation before the state
exchange, the state lives in the state store of the stream's checkpoint
(use the RocksDB provider at scale, as :mod:`cohortlens.session` does), and
a repeat or a lower version never changes it.  The report is a batch
aggregate over the last committed state, read with Spark's state data
source, so it reflects every row up to the last completed micro-batch; a
restart continues from the checkpoint, neither losing nor double-counting
rows.

Landed-upload quality adds up line counts per upload, which may land in
parts.  Only an upload's first line tells how to read the others, so lines that
come without it are counted both ways, and the report picks one once the first
line is there.  Each batch's counts are written to a folder named after the
batch id (overwritten if the batch is re-run).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct
from cohortlens.session import DEFAULT_CONF

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def latest_per_record(stream: DataFrame, values: dict, key: str = "record_id",
                      version: str = "version") -> DataFrame:
    """Streaming aggregate holding, per key, the values of its highest
    version (ties are identical copies)."""
    latest = F.max(F.struct(F.col(version).alias("version"),
                            *[expr.alias(name) for name, expr in values.items()]))
    return stream.groupBy(key).agg(latest.alias("latest"))


def _finish(q, available_now: bool, timeout_s: float | None):
    """With ``available_now``, wait until the stream has processed what is
    available; past ``timeout_s`` seconds the stream is stopped and an
    error raised instead of waiting forever."""
    if available_now:
        done = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if timeout_s and not done:
            q.stop()
            raise TimeoutError(f"stream {q.id} did not finish within {timeout_s} s")
    return q


def run_state(aggregate: DataFrame, checkpoint: str, available_now: bool = True,
              timeout_s: float | None = None):
    """Run a state-keeping streaming aggregate; the state is the product.

    A new stream keeps its state in RocksDB, whatever the session's setting, as the
    state of every record does not fit in memory; a restarted one stays with its store.
    """
    writer = (aggregate.writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = aggregate.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, DEFAULT_CONF[_PROVIDER])
    try:
        query = writer.start()
    finally:
        conf.set(_PROVIDER, before)
    return _finish(query, available_now, timeout_s)


def read_latest(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """The committed per-record state of a :func:`latest_per_record`
    stream: the key and the latest values, one row per record."""
    if not path_exists(spark, os.path.join(checkpoint, "state")):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.*"), F.col(f"value.{buffer}.*"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _write_batch(agg: DataFrame, sink: str, batch_id: int) -> None:
    agg.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


# -- lifestyle-group prevalence ----------------------------------------------------

_PREV_STATE = ("record_id long, version int, lifestyle_group string, bp int, blds int, "
               "liver int")


def run_lifestyle_prevalence(stream: DataFrame, checkpoint: str, available_now: bool = True,
                             timeout_s: float | None = None):
    """Start (and with ``available_now`` finish) the stream that keeps each
    record's latest lifestyle group and risk flags."""
    state = latest_per_record(stream, {
        "lifestyle_group": fx.lifestyle_group(),
        "bp": fx.bp_high_flag(),
        "blds": fx.blds_high_flag(),
        "liver": fx.liver_risk_flag(),
    })
    return run_state(state, checkpoint, available_now, timeout_s)


def lifestyle_prevalence_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current lifestyle-group prevalence from the committed state: per
    group the share with each risk flag (null when no record has it)."""
    latest = read_latest(spark, checkpoint, _PREV_STATE)
    g = latest.groupBy("lifestyle_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("bp") == 1, 1)).alias("bp"),
        F.sum(F.when(F.col("blds") == 1, 1)).alias("blds"),
        F.sum(F.when(F.col("liver") == 1, 1)).alias("liver"))
    return g.select(
        "lifestyle_group",
        pct(F.col("bp"), F.col("n")).alias("bp_high_pct"),
        pct(F.col("blds"), F.col("n")).alias("blds_high_pct"),
        pct(F.col("liver"), F.col("n")).alias("liver_risk_pct"),
    )


# -- check-ups per center and exam day ----------------------------------------------

_DAY_STATE = "record_id long, version int, center_id int, exam_day date"


def run_exam_day_counts(stream: DataFrame, checkpoint: str, available_now: bool = True,
                        timeout_s: float | None = None):
    """Stream that keeps each record's latest center and exam day (UTC);
    rows without an exam time are left out.  Late rows simply update the
    state of their record, whatever their delay (no watermark drops them)."""
    timed = stream.filter(F.col("exam_ts").isNotNull())
    state = latest_per_record(timed, {"center_id": F.col("center_id"),
                                      "exam_day": fx.utc_date("exam_ts")})
    return run_state(state, checkpoint, available_now, timeout_s)


def exam_day_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    latest = read_latest(spark, checkpoint, _DAY_STATE)
    return latest.groupBy("center_id", "exam_day").agg(F.count(F.lit(1)).alias("records"))


# -- landed upload quality ------------------------------------------------------------

# ``row_ids``: what the upload's first line says about leading row ids, where the
# batch has it.  ``read_as``: how lines without their first line were read.
_QUALITY_SCHEMA = ("file_id long, header_lines long, accepted_lines long, rejected_lines long, "
                   "row_ids boolean, read_as boolean")


def upload_quality_report(spark: SparkSession, sink: str) -> DataFrame:
    """Line counts per upload over all batches.  Until its first line lands, an
    upload is read as one without row ids."""
    parts = _read_sink(spark, sink, _QUALITY_SCHEMA)
    has_ids = parts.groupBy("file_id").agg(F.coalesce(F.bool_or("row_ids"), F.lit(False)).alias("has_ids"))
    g = parts.join(has_ids, "file_id").filter("read_as is null or read_as = has_ids").groupBy("file_id").agg(
        F.sum("header_lines").alias("header_lines"),
        F.sum("accepted_lines").alias("accepted_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
    )
    total = F.col("header_lines") + F.col("accepted_lines") + F.col("rejected_lines")
    return g.select("file_id", "header_lines", "accepted_lines", "rejected_lines",
                    pct(F.col("rejected_lines"), total).alias("rejected_pct"))
