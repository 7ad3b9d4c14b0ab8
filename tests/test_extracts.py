"""Extracts per center and year, before and after records move between them."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens import reports
from cohortlens.plans.extracts import read_extracts, store_extracts


def test_moved_records_leave_their_old_extract(spark, tiny, tmp_path):
    clean, path = reports._clean(spark, tiny), str(tmp_path / "extracts")
    store_extracts(clean, path)
    stored = read_extracts(spark, path, clean)
    assert sorted(stored.columns) == sorted([*clean.columns, "exam_year"]) and stored.count() == clean.count()
    one = stored.filter(F.col("exam_year").isNotNull()).first()
    mine = (F.col("center_id") == one.center_id) & (F.col("exam_year") == one.exam_year)
    whole = stored.filter(mine)
    # Only the extract's own folder is opened.
    names = {r[0] for r in whole.select(F.input_file_name()).distinct().collect()}
    assert names and all(f"center_id={one.center_id}/exam_year={one.exam_year}/" in name for name in names)
    assert "PartitionFilters: [isnotnull(center_id" in whole._jdf.queryExecution().toString()

    # All of the center's records move to a new center; its extracts go.
    count = clean.filter(F.col("center_id") == one.center_id).count()
    moved = clean.withColumn("center_id", F.when(F.col("center_id") == one.center_id, -1).otherwise(F.col("center_id")))
    store_extracts(moved, path)
    spark.catalog.refreshByPath(path)
    again = read_extracts(spark, path, clean)
    assert again.filter(F.col("center_id") == one.center_id).isEmpty()
    assert again.filter("center_id = -1").count() == count and again.count() == clean.count()
    assert not list((tmp_path / "extracts").glob(f"center_id={one.center_id}"))
    store_extracts(clean.limit(0), path)
    spark.catalog.refreshByPath(path)
    assert read_extracts(spark, path, clean).isEmpty()
