"""Compare smokers with like non-smokers, so that age, sex, drinking and body
build do not distort what smoking does to heart risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct
from cohortlens.operators.matching import nearest_controls

LIKENESS = ["sex", "drk_yn", "age_group", "bmi_category"]


def match_smokers(harmonized: DataFrame) -> DataFrame:
    """One row per smoker's record: ``record_id``, ``control_record_id`` (the
    non-smoker's record of another person that is alike and nearest in exam time, or
    null) and the heart risk of both, ``risk`` and ``control_risk``.

    ``harmonized`` has the load columns ``person_id`` and ``exam_ts``.  Records
    without one of them or without a sex, drinking or smoking code take no part.
    """
    known = harmonized.dropna(subset=["person_id", "exam_ts", "sex", "drk_yn", "smk_stat_type_cd"])
    rows = known.withColumns(fx.feature_columns()).select(
        "record_id", "person_id", F.unix_micros("exam_ts").alias("time"), *LIKENESS,
        (F.col("smk_stat_type_cd") == P.SMOKER_CODE).alias("smoker"), fx.heart_disease_risk().alias("risk"))
    smokers = rows.filter("smoker")
    matched = nearest_controls(smokers, rows.filter("not smoker"), LIKENESS)
    risks = rows.select("record_id", "risk")
    return matched.join(risks, "record_id").join(
        risks.toDF("control_record_id", "control_risk"), "control_record_id", "left").select(
        "record_id", "control_record_id", "risk", "control_risk")


def risk_shares(pairs: DataFrame) -> DataFrame:
    """One row: smokers' records, those with a control, and the share at heart risk
    (0-100) among these and among their controls, a control counting once per smoker."""
    matched = F.col("control_record_id").isNotNull()
    counts = pairs.agg(F.count(F.lit(1)).alias("smoker_records"), F.count_if(matched).alias("matched"),
                       F.count_if(matched & (F.col("risk") == 1)).alias("at_risk"),
                       F.count_if(F.col("control_risk") == 1).alias("controls_at_risk"))
    return counts.select("smoker_records", "matched", pct(F.col("at_risk"), F.col("matched")).alias("smokers_at_risk_pct"),
                         pct(F.col("controls_at_risk"), F.col("matched")).alias("controls_at_risk_pct"))
