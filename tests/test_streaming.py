"""Streaming reports apply corrections, ignore repeats and lower versions,
and count late rows on their own day (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import time

from cohortlens import streaming
from cohortlens.schema import RAW_COLUMNS

UTC = dt.timezone.utc


def _row(record_id, version, smk, drk, sbp, exam, loaded):
    raw = {n: None for n, _ in RAW_COLUMNS}
    raw.update(sex="Male", smk_stat_type_cd=smk, drk_yn=drk, sbp=sbp, dbp=70, blds=90,
               sgot_ast=20, sgot_alt=20, gamma_gtp=20)
    return (record_id, version, 1, 10, 1, exam, loaded, *[raw[n] for n, _ in RAW_COLUMNS])


SCHEMA = ("record_id bigint, version int, person_id bigint, center_id int, file_id bigint, "
          "exam_ts timestamp, loaded_at timestamp, "
          + ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS))


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
        time.sleep(0.05)


def test_latest_version_streams(spark, tmp_path):
    d1 = dt.datetime(2023, 5, 1, 8, tzinfo=UTC)
    d2 = dt.datetime(2023, 5, 2, 8, tzinfo=UTC)
    late_day = dt.datetime(2021, 1, 3, 23, 30, tzinfo=UTC)
    batches = [
        [_row(1, 1, 1, "N", 120, d1, d1), _row(2, 1, 3, "Y", 150, d1, d1)],
        # record 1 corrected: now a smoking drinker with high pressure; record 2 repeated
        [_row(1, 2, 3, "Y", 160, d2, d2), _row(2, 1, 3, "Y", 150, d1, d1)],
        # a late lower version of record 1, and a row that arrives two years late
        [_row(1, 1, 1, "N", 120, d1, d2), _row(3, 1, 2, "N", 110, late_day, d2)],
    ]
    landing = str(tmp_path / "landing")
    _land(spark, landing, batches)
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("basePath", landing).parquet(landing))
    ck = str(tmp_path / "ck-prev")
    streaming.run_lifestyle_prevalence(stream, ck, timeout_s=600)
    prev = {r.lifestyle_group: r for r in streaming.lifestyle_prevalence_report(spark, ck).collect()}
    assert set(prev) == {"S_D", "NS_ND"}
    assert prev["S_D"].bp_high_pct == 100.0
    assert prev["NS_ND"].bp_high_pct is None

    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("basePath", landing).parquet(landing))
    ck2 = str(tmp_path / "ck-days")
    streaming.run_exam_day_counts(stream, ck2, timeout_s=600)
    days = {(r.center_id, r.exam_day): r.records for r in streaming.exam_day_report(spark, ck2).collect()}
    assert days == {(10, dt.date(2023, 5, 1)): 1, (10, dt.date(2023, 5, 2)): 1,
                    (10, dt.date(2021, 1, 3)): 1}
