"""Jobs that read only new files give what a full run gives."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens import sql
from cohortlens.operators.current import clean_table
from cohortlens.plans.history import extend_history
from cohortlens.plans.upsert import STORED_COLUMNS, apply_new_files
from cohortlens.sources import tables
from cohortlens.sources.changes import unread
from tests.oracle import compare


@pytest.fixture
def growing(spark, tiny, tmp_path):
    """A table that takes up a share of the check-ups with each call: by version
    and record, so that corrections come before what they correct, and late."""
    table = str(tmp_path / "checkups.parquet")
    rows = tables.checkups(spark, tiny).withColumn("at", F.pmod(F.xxhash64("record_id", "version"), F.lit(3)))

    def grow(at: int) -> str:
        rows.filter(F.col("at") == at).drop("at").coalesce(1).write.mode("append").parquet(table)
        return table

    return grow


def test_only_new_files_are_read(spark, growing, tmp_path):
    first = unread(spark, growing(0), [], str(tmp_path))
    growing(1)
    table = growing(2)
    second = unread(spark, table, first.files, str(tmp_path))
    assert first.anew and not second.anew and len(second.rows.inputFiles()) == 2
    assert unread(spark, table, second.files, str(tmp_path)) is None
    os.remove(glob.glob(f"{table}/part-*")[0])
    assert unread(spark, table, second.files, str(tmp_path)).anew


def _history(table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW checkups AS SELECT * FROM read_parquet('{table}/*.parquet')")
    return con.execute(sql.load("monthly_report_history")).fetchall()


def test_history_and_clean_table_grow_with_the_files(spark, growing, tmp_path):
    for at in range(3):
        table = growing(at)
        for _ in range(2):  # the second time finds nothing new
            report = [tuple(r) for r in extend_history(spark, table, str(tmp_path / "history")).collect()]
            assert not compare(report, _history(table))
        stored = apply_new_files(spark, table, str(tmp_path / "clean"))
        whole = clean_table(spark.read.parquet(table), keep=["version"]).select(*STORED_COLUMNS)
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    assert len(report) > 50
    # A file that goes takes its rows along.
    os.remove(glob.glob(f"{table}/part-*")[0])
    report = [tuple(r) for r in extend_history(spark, table, str(tmp_path / "history")).collect()]
    assert not compare(report, _history(table))


def test_history_of_nothing(spark, growing, tmp_path):
    table = str(tmp_path / "none.parquet")
    spark.read.parquet(growing(0)).limit(0).write.parquet(table)
    assert extend_history(spark, table, str(tmp_path / "history")).count() == 0
