"""Keep a stored clean table current by merging new loads into it.

The table is append-only Parquet: a load adds its new records and its
corrections, and readers take the highest version of each record.  A merge
therefore writes as much as the load holds, however large the table is, and
applying a load again adds nothing.  :func:`compact` drops superseded
versions now and then.

A ledger names the folder of the table's present generation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.current import clean_from_raw, latest_per_key
from cohortlens.schema import CLEAN_TABLE_COLUMNS
from cohortlens.sources import snapshots
from cohortlens.sources.changes import unread

STORED_COLUMNS = ["record_id", "version", *CLEAN_TABLE_COLUMNS[1:]]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, with its newest files, or None."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return None
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def merge_load(spark: SparkSession, table_path: str, incoming: DataFrame) -> None:
    """Append to the table those raw check-up rows (record_id, version and the
    24 raw columns) that are new or have a higher version than the stored one."""
    latest = latest_per_key(incoming, "record_id", [F.col("version").desc()])
    derived = clean_from_raw(latest, keep=["version"]).select(*STORED_COLUMNS)
    stored = _read(spark, table_path)
    if stored is not None:
        known = stored.groupBy(F.col("record_id").alias("_id")).agg(
            F.max("version").alias("_stored"), F.lit(True).alias("_known"))
        higher = F.coalesce(F.col("version") > F.col("_stored"), F.col("_stored").isNull() & F.col("version").isNotNull())
        derived = derived.join(known, F.col("record_id").eqNullSafe(F.col("_id")), "left").filter(
            F.col("_known").isNull() | higher).select(*STORED_COLUMNS)
    derived.write.mode("append").parquet(table_path)


def current_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per record of the stored table: its highest version."""
    return latest_per_key(_read(spark, table_path), "record_id", [F.col("version").desc()]).select(*STORED_COLUMNS)


def _generation(spark: SparkSession, store: str) -> int:
    """Present generation of the table."""
    ledger = _read(spark, os.path.join(store, "ledger"))
    return (ledger.agg(F.max("generation")).first()[0] or 0) if ledger is not None else 0


def apply_loads(spark: SparkSession, checkups: DataFrame, store: str) -> DataFrame:
    """Merge what is new in ``checkups`` into the table in ``store`` and return
    its current rows.

    New rows are told by record and version, not by load time: a load can come
    in late, or without a time.
    """
    table_path = os.path.join(store, f"clean-{_generation(spark, store)}")
    merge_load(spark, table_path, checkups)
    return current_rows(spark, table_path)


def apply_new_files(spark: SparkSession, table: str, store: str) -> DataFrame:
    """Merge the files that the check-up table at ``table`` has gained since the last
    call, and return the current rows.

    Only new files and the keys of the stored table are read.  Files count as
    merged once their rows are stored; merging one again changes nothing.
    """
    known = snapshots.latest(spark, store) or {"files": []}
    new = unread(spark, table, known["files"], store)
    if new is None:
        return current_rows(spark, os.path.join(store, f"clean-{_generation(spark, store)}"))
    out = apply_loads(spark, new.rows, store)
    snapshots.commit(spark, store, {"files": new.files})
    return out


def compact(spark: SparkSession, store: str) -> None:
    """Write the current rows as the table's next generation.  Readers of the
    old one are not disturbed; its folder can be deleted once they are done."""
    generation = _generation(spark, store)
    current_rows(spark, os.path.join(store, f"clean-{generation}")).write.mode("overwrite").parquet(
        os.path.join(store, f"clean-{generation + 1}"))
    spark.createDataFrame([(generation + 1,)], "generation int").write.mode("append").parquet(os.path.join(store, "ledger"))
