"""The stored clean table takes new loads and corrections, and re-applying a
load changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.current import clean_table
from cohortlens.plans.upsert import STORED_COLUMNS, apply_loads, compact, current_rows, merge_load
from cohortlens.sources import tables


def _same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _clean(checkups):
    return clean_table(checkups, keep=["version"]).select(*STORED_COLUMNS)


def test_merge_appends_only_what_changed(spark, tiny, tmp_path):
    first = tables.checkups(spark, tiny).filter(F.col("version") == 1)
    table = str(tmp_path / "clean")
    merge_load(spark, table, first)
    before = spark.read.parquet(table).count()
    # one correction of an existing record, and one record the table does not have
    target = first.orderBy("record_id").limit(1).withColumn("version", F.lit(99)).withColumn("sbp", F.lit(200))
    fresh = first.orderBy("record_id").limit(1).withColumn("record_id", F.lit(-7).cast("long"))
    for _ in range(2):  # the second time changes nothing
        merge_load(spark, table, target.unionByName(fresh))
        assert spark.read.parquet(table).count() == before + 2
    row = current_rows(spark, table).filter(F.col("record_id") == target.first().record_id).collect()
    assert len(row) == 1 and row[0].version == 99 and row[0].sbp == 200 and row[0].bp_high_flag == 1


def test_later_loads_reach_the_stored_table(spark, tiny, tmp_path):
    checkups = tables.checkups(spark, tiny)
    cuts = checkups.select(F.percentile_approx("loaded_at", [0.4, 0.8])).first()[0]
    store = str(tmp_path / "store")
    for cut in cuts:
        part = checkups.filter(F.col("loaded_at") <= F.lit(cut))
        assert _same(apply_loads(spark, part, store), _clean(part))
    compact(spark, store)
    assert _same(apply_loads(spark, checkups, store), _clean(checkups))
    assert _same(apply_loads(spark, checkups, store), _clean(checkups))


def test_late_and_undated_loads_are_merged(spark, tiny, tmp_path):
    checkups = tables.checkups(spark, tiny)
    middle = checkups.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    store = str(tmp_path / "store")
    apply_loads(spark, checkups.filter(F.col("loaded_at") > F.lit(middle)), store)
    assert _same(apply_loads(spark, checkups, store), _clean(checkups))
    undated = checkups.limit(1).withColumns({"record_id": F.lit(-7).cast("long"), "loaded_at": F.lit(None).cast("timestamp")})
    assert _same(apply_loads(spark, checkups.unionByName(undated), store), _clean(checkups.unionByName(undated)))


def test_loads_out_of_version_order(spark, tiny, tmp_path):
    checkups = tables.checkups(spark, tiny)
    table = str(tmp_path / "clean")
    merge_load(spark, table, checkups.filter(F.col("version") > 1))
    merge_load(spark, table, checkups.filter(F.col("version") == 1))
    assert _same(current_rows(spark, table), _clean(checkups))
