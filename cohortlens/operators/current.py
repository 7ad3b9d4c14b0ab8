"""Reduce loaded check-ups to one current row per record.

A record can arrive several times: as exact repeats of one delivery and
as corrections re-sent with a higher ``version``.  The current row of a
record is the row with its highest version; load time never decides.

The reduction is a top-1-per-key window.  Spark plans it as a partial
group limit on the map side (repeats and lower versions that share a
partition are dropped before the shuffle), one hash exchange on
``record_id`` and a final limit; no group is ever collected, so a record
with many copies costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import features as fx
from cohortlens.schema import CLEAN_TABLE_COLUMNS, FEATURE_TABLE_COLUMNS


def latest_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` (ties broken arbitrarily)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_records(checkups: DataFrame) -> DataFrame:
    """One row per ``record_id``: its highest version, all columns unchanged.

    Rows equal in (record_id, version) are identical copies, so which copy
    survives does not matter.
    """
    return latest_per_key(checkups, "record_id", [F.col("version").desc()])


def distinct_versions(checkups: DataFrame) -> DataFrame:
    """One row per (record_id, version): exact repeats collapsed."""
    return checkups.dropDuplicates(["record_id", "version"])


def with_features(current: DataFrame) -> DataFrame:
    """Append BMI, bands, risk flags and lifestyle group to current rows."""
    return current.withColumns(fx.feature_columns())


def with_outlier_flags(features: DataFrame) -> DataFrame:
    """Append the seven outlier flags; no row is removed."""
    return features.withColumns(fx.outlier_flags())


def feature_table(checkups: DataFrame) -> DataFrame:
    """Feature table: record_id, the 24 raw columns and the seven derived ones."""
    return with_features(current_records(checkups)).select(*FEATURE_TABLE_COLUMNS)


def clean_table(checkups: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean table: the feature table plus the seven outlier flags.

    ``keep`` lists extra load columns (``version``, ``center_id``, ``exam_ts``,
    ...) to carry along for reports that group by them.
    """
    extra = [c for c in (keep or []) if c not in CLEAN_TABLE_COLUMNS]
    cur = current_records(checkups)
    out = with_outlier_flags(with_features(cur))
    return out.select(*CLEAN_TABLE_COLUMNS, *extra)


def clean_from_raw(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Derive the clean-table columns from rows that already hold one row per
    record (no version reduction); ``keep`` carries extra columns along."""
    extra = [c for c in (keep or []) if c not in CLEAN_TABLE_COLUMNS]
    out = with_outlier_flags(with_features(rows))
    return out.select(*CLEAN_TABLE_COLUMNS, *extra)

