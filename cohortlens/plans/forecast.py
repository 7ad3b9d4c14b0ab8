"""Forecast a person's heart risk at the next check-up from the present one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import evaluation as ev
from cohortlens.models import fit, prepare
from cohortlens.operators.sequence import next_in_order
from cohortlens.session import ensure_checkpoint_dir


def _dated(clean: DataFrame) -> DataFrame:
    """Check-ups that have a place in a person's history."""
    return clean.filter(F.col("person_id").isNotNull() & F.col("exam_ts").isNotNull())


def _with_features(rows: DataFrame) -> DataFrame:
    """Rows with all 13 features, with the categories as text."""
    return prepare.forest_rows(rows)


def checkup_pairs(clean: DataFrame) -> DataFrame:
    """Every check-up that has all features and a next one of the same person
    (by exam time, then record), with ``next_record_id``, ``label``, the heart-risk
    target at the next check-up, and ``split``.

    The split goes by person, so nobody is on both sides of it.
    """
    rows = prepare.with_targets(_dated(clean))
    pairs = next_in_order(rows, "person_id", ["exam_ts", "record_id"], ["record_id", "heart_disease_risk"],
                          keep=prepare.FOREST_SOURCES)
    labelled = _with_features(pairs).withColumn("label", F.col("next_heart_disease_risk"))
    ensure_checkpoint_dir(clean.sparkSession)
    # Read by every pass of the learner, so paired only once.
    return prepare.keyed_split(labelled, "person_id").checkpoint()


def train(pairs: DataFrame) -> PipelineModel:
    """A random forest on the pairs of the training persons.  A code that only
    others have is scored as an unknown one."""
    known = pairs.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    return fit.fit_forest(known, prepare.forest_encoder(known, handle_invalid="keep"))


def held_out_forecasts(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """The forecast for every pair of the held-out persons."""
    return fit.score(model, pairs.filter(F.col("split") == "test")).select(
        "record_id", "next_record_id", "label", ev.positive_probability("p").alias("probability_high_risk"))


def latest_forecasts(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """For every person, the forecast from the latest check-up that has all
    features: ``person_id``, ``record_id``, ``center_id``, ``exam_ts`` and
    ``probability_high_risk`` at the next check-up."""
    rows = prepare.complete(_dated(clean), prepare.FOREST_SOURCES)
    columns = ["exam_ts", "record_id", "center_id", *prepare.FOREST_SOURCES]
    # An aggregate, so a person's many check-ups meet as partial results only.
    latest = rows.groupBy("person_id").agg(F.max(F.struct(*columns)).alias("latest")).select("person_id", "latest.*")
    return fit.score(model, _with_features(latest)).select(
        "person_id", "record_id", "center_id", "exam_ts", ev.positive_probability("p").alias("probability_high_risk"))
