"""Main reports on a few check-ups, with results worked out by hand.

The rows are made up for the test: a repeated row, a correction that loads
before the version it replaces, nulls and an empty string.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens import reports
from cohortlens.schema import RAW_COLUMNS

DAY = dt.datetime(2023, 5, 1, 8, tzinfo=dt.timezone.utc)
SCHEMA = ("record_id bigint, version int, person_id bigint, center_id int, file_id bigint, exam_ts timestamp, "
          "loaded_at timestamp, " + ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS))


def _row(record_id, version=1, days=0, **values):
    raw = dict.fromkeys(n for n, _ in RAW_COLUMNS) | dict(
        sex="Male", age=40, height=200, weight=80.0, sbp=120, dbp=70, blds=90, sgot_ast=20, sgot_alt=20,
        gamma_gtp=20, smk_stat_type_cd=1, drk_yn="N") | values
    return (record_id, version, record_id, 10, 1, DAY, DAY + dt.timedelta(days=days), *raw.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    rows = [
        _row(1), _row(1),
        _row(2, version=2, days=1, sbp=150), _row(2, version=1, days=9, sbp=110),
        _row(3, smk_stat_type_cd=3, drk_yn="Y", blds=130, weight=120.0),
        _row(4, smk_stat_type_cd=None, drk_yn="", sbp=None, age=None),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/checkups.parquet")
    return str(path)


def test_current_records_take_the_highest_version(spark, folder):
    assert {(r.record_id, r.version, r.sbp) for r in reports.current_checkups(spark, folder).collect()} == {
        (1, 1, 120), (2, 2, 150), (3, 1, 120), (4, 1, None)}


def test_quality_reports(spark, folder):
    missing = reports.missing_value_counts(spark, folder).first()
    assert (missing.total_rows, missing.missing_age, missing.missing_sbp, missing.missing_drk_yn) == (4, 1, 1, 1)
    domains = {(r.column_name, r.value): r.records for r in reports.category_domains(spark, folder).collect()}
    assert domains == {("smk_stat_type_cd", "1"): 2, ("smk_stat_type_cd", "3"): 1, ("smk_stat_type_cd", None): 1,
                       ("drk_yn", "N"): 2, ("drk_yn", "Y"): 1, ("drk_yn", ""): 1}
    ranges = reports.measurement_ranges(spark, folder).first()
    assert (ranges.min_sbp, ranges.max_sbp, ranges.min_weight, ranges.max_weight) == (120, 150, 80.0, 120.0)


def test_summaries(spark, folder):
    groups = {r.lifestyle_group: (r.bp_high_pct, r.blds_high_pct)
              for r in reports.lifestyle_group_prevalence(spark, folder).collect()}
    assert groups == {"NS_ND": (50.0, None), "S_D": (None, 100.0), "UNKNOWN": (None, None)}
    bmi = {r[0]: r[1] for r in reports.lifestyle_group_bmi(spark, folder).collect()}
    assert bmi == pytest.approx({"NS_ND": 20.0, "S_D": 30.0, "UNKNOWN": 20.0})


def test_reports_read_the_stored_table_until_the_checkups_change(spark, folder):
    plan = reports.population_means(spark, folder)._jdf.queryExecution().toString()
    assert "record_id" not in plan.split("Physical Plan")[1] and "Window" not in plan
    spark.createDataFrame([_row(5)], SCHEMA).write.mode("append").parquet(f"{folder}/checkups.parquet")
    assert reports.missing_value_counts(spark, folder).first().total_rows == 5
