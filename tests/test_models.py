"""Model invariants on the sf0.01 tables: splits, probabilities, importances,
coefficients, mixture numbering and quality bars."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens import reports
from cohortlens.models import prepare
from cohortlens.operators import current as cur
from cohortlens.plans import jobs
from cohortlens.sources import tables


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cur.clean_table(tables.checkups(spark, sf001)).cache()


def test_keyed_split_is_stable_and_near_share(spark, clean):
    a = prepare.keyed_train_test_split(clean)
    b = prepare.keyed_train_test_split(clean.repartition(3))
    da = {r.record_id: r.split for r in a.collect()}
    db = {r.record_id: r.split for r in b.collect()}
    assert da == db
    share = sum(1 for v in da.values() if v == "train") / len(da)
    assert abs(share - 0.8) <= 0.01


def test_complete_case_report_counts(spark, sf001):
    rep = {r.model: r for r in reports.complete_case_report(spark, sf001).collect()}
    assert rep["forest"].complete_rows == reports.forest_feature_vectors(spark, sf001).count()
    assert rep["mixture"].complete_rows == reports.mixture_standardized_features(spark, sf001).count()


def test_scoring_keeps_the_published_model(spark, sf001, tmp_path):
    from cohortlens import reports

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("checkups", "checkup_lines", "upload_files"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    with pytest.raises(FileNotFoundError, match="publish"):
        reports.cvd_risk_batch_scoring(spark, str(folder))
    reports.publish_models(spark, str(folder))
    before = reports.cvd_risk_batch_scoring(spark, str(folder)).collect()
    # A new load changes the check-ups, not the model.
    more = spark.read.parquet(f"{sf001}/checkups.parquet").limit(500).selectExpr("* except (record_id)", "-record_id as record_id")
    more.write.mode("append").parquet(str(folder / "checkups.parquet"))
    after = reports.cvd_risk_batch_scoring(spark, str(folder)).collect()
    assert before and sorted(before) == sorted(after)


def test_forest_takes_many_codes(spark, sf001):
    from pyspark.sql import functions as F

    from cohortlens.operators.current import clean_table
    from cohortlens.plans import jobs

    rows = spark.read.parquet(f"{sf001}/checkups.parquet").withColumn(
        "sex", F.concat(F.lit("code "), (F.col("record_id") % 40).cast("string")))
    assert jobs.train_forest(clean_table(rows)).stages[-1].getMaxBins() >= 40


def test_drift_report_covers_every_scored_row(spark, sf001):
    reports.publish_models(spark, sf001)
    drift = reports.model_scoring_drift(spark, sf001).collect()
    scored = reports.cvd_risk_batch_scoring(spark, sf001).collect()
    assert sum(r.ingested_rows for r in drift) == reports.incremental_file_ingest(spark, sf001).count()
    assert sum(r.scored_rows for r in drift) == len(scored)
    assert sum(r.high_risk_rows for r in drift) == sum(r.prediction == 1 for r in scored)
    assert len({r.baseline_pct for r in drift}) == 1 and 0 < drift[0].baseline_pct < 100
    assert all((r.high_risk_pct is None) == (r.scored_rows == 0) for r in drift)
