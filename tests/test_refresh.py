"""Uploads that land in parts, and the cohort refresh through stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import reports
from cohortlens.operators.current import clean_from_raw
from cohortlens.plans import refresh
from cohortlens.sources import snapshots, tables


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_refresh_survives_stops_and_finds_what_is_new(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    for name in ("checkups", "upload_files"):
        tables.read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    lines = tables.checkup_lines(spark, sf001)
    files = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    lines.filter(F.col("file_id") <= files[len(files) // 2]).write.parquet(f"{folder}/checkup_lines.parquet")

    def expected():
        clean = reports._clean(spark, folder).withColumn("file_id", F.lit(None).cast("long"))
        new = clean_from_raw(reports.incremental_file_ingest(spark, folder).withColumn("record_id", F.lit(None).cast("long")),
                             ["file_id"])
        return {r.lifestyle_group: r for r in refresh.lifestyle_report(clean.select(new.columns).unionByName(new)).collect()}

    def check(report):
        rows, wanted = {r.lifestyle_group: r for r in report.collect()}, expected()
        assert rows.keys() == wanted.keys()
        for group, row in rows.items():
            assert tuple(row)[1:] == pytest.approx(tuple(wanted[group])[1:], rel=1e-12)
        records = tables.checkups(spark, folder).select("record_id").distinct().count()
        assert sum(r.people for r in rows.values()) == records + reports.incremental_file_ingest(spark, folder).count()
        return sum(r.new_people for r in rows.values())

    # Stop just before the commit: the next run starts from the last state.
    with monkeypatch.context() as stopped:
        stopped.setattr(snapshots, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reports.cohort_refresh(spark, folder)
    first = check(reports.cohort_refresh(spark, folder))
    state = snapshots.latest(spark, reports._named_store(spark, "cohort", folder))
    assert check(reports.cohort_refresh(spark, folder)) == first > 0
    assert snapshots.latest(spark, reports._named_store(spark, "cohort", folder)) == state

    lines.filter(F.col("file_id") > files[len(files) // 2]).write.mode("append").parquet(f"{folder}/checkup_lines.parquet")
    assert check(reports.cohort_refresh(spark, folder)) > first
    grown = snapshots.latest(spark, reports._named_store(spark, "cohort", folder))
    assert grown["uploads"][:-1] == state["uploads"] and grown["checkups"] == state["checkups"]

    # A new upload comes into the check-ups, so its rows are no longer new ones.
    known = reports.incremental_file_ingest(spark, folder).first().file_id
    tables.checkups(spark, folder).limit(1).withColumns({
        "file_id": F.lit(known), "record_id": F.lit(-1).cast("long")}).write.mode("append").parquet(f"{folder}/checkups.parquet")
    after = {r.lifestyle_group: r for r in reports.cohort_refresh(spark, folder).collect()}
    of_file = reports.incremental_file_ingest(spark, folder).filter(F.col("file_id") == known).count()
    everyone = reports.incremental_file_ingest(spark, folder).count()
    assert sum(r.new_people for r in after.values()) == everyone - of_file
