"""End-to-end model jobs: heart-risk forest, diabetes logistic regression,
health segmentation mixture, and batch scoring with their stored models.

Each job trains once, stores the narrow scored table for its several
reports, and writes every report as a headed CSV folder.  Fitted models go to
a registry, so scoring jobs load them instead of refitting.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import evaluation as ev
from cohortlens import presets as P
from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct
from cohortlens.models import fit, prepare, registry
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.export import csv_export, csv_export_if_any


def _labelled(rows: DataFrame, target: str) -> DataFrame:
    return rows.withColumn("label", F.col(target).cast("double"))


# -- heart-risk forest ---------------------------------------------------------------

def forest_training_rows(clean: DataFrame) -> DataFrame:
    rows = prepare.forest_rows(prepare.with_targets(clean))
    return prepare.keyed_split(_labelled(rows, "heart_disease_risk"))


def _staged(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Checkpoint the narrow training rows once: the indexer fit and every
    pass of the learner then read them instead of re-running the record
    reduction over the full table."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.select(*dict.fromkeys(cols)).checkpoint(eager=True)


def _written(scored: DataFrame) -> DataFrame:
    """``scored``, computed once: its reports and the caller read the stored rows."""
    ensure_checkpoint_dir(scored.sparkSession)
    return scored.checkpoint(eager=True)


def train_forest(clean: DataFrame) -> PipelineModel:
    """Fit the heart-risk forest on the 'train' records; category indexes
    come from all complete records."""
    rows = _staged(forest_training_rows(clean), [
        "record_id", "label", "split", "sex_text", "smk_stat_type_cd_text",
        *[c for c in P.FOREST_SLOTS if c not in ("sex_num", "smk_stat_type_cd_index")]])
    encoder = prepare.forest_encoder(rows)
    return fit.fit_forest(rows.filter(F.col("split") == "train"), encoder)


def stored_forest(spark: SparkSession, clean: DataFrame, model_dir: str) -> PipelineModel:
    """The forest stored in ``model_dir``; trained and stored first if absent."""
    return registry.stored(spark, model_dir, "cvd_forest", lambda: train_forest(clean))


def cvd_risk_forest(spark: SparkSession, clean: DataFrame, model_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Score the held-out records with the heart-risk forest and, when
    ``out_dir`` is given, export its reports there."""
    model = stored_forest(spark, clean, model_dir)
    test = forest_training_rows(clean).filter(F.col("split") == "test")
    scored = fit.score(model, test).withColumn("label", F.col("heart_disease_risk"))
    scored = ev.with_class_texts(scored, P.CVD_TRUTH_TEXT).withColumn(
        "probability_high_risk", ev.positive_probability("p"))
    keep = ["record_id", "label", "prediction", "probability_high_risk", "label_text",
            "prediction_text", *[c for c in P.FOREST_SLOTS]]
    narrow = scored.select(*keep)
    if out_dir:
        narrow = _written(narrow)
        export_forest_reports(spark, narrow, model, out_dir)
    return narrow.select("record_id", "label", "prediction", "probability_high_risk",
                         "label_text", "prediction_text")


def export_forest_reports(spark: SparkSession, scored: DataFrame, model: PipelineModel,
                          out_dir: str) -> None:
    cols = ["record_id", "label_text", "prediction_text", "probability_high_risk", *P.FOREST_SLOTS]
    csv_export(ev.prediction_table(scored, cols), os.path.join(out_dir, "predictions_full"))
    csv_export(ev.risk_summary(scored), os.path.join(out_dir, "risk_summary"), single_file=True)
    csv_export(ev.confusion_matrix(scored), os.path.join(out_dir, "confusion_matrix"), single_file=True)
    csv_export(ev.label_rmse(scored), os.path.join(out_dir, "rmse"), single_file=True)
    csv_export_if_any(ev.misclassified(scored, cols), os.path.join(out_dir, "misclassified_cases"))
    csv_export(forest_feature_importance_df(spark, model), os.path.join(out_dir, "feature_importance"),
               single_file=True)


def forest_feature_importance_df(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(fit.forest_importance(model), "feature string, importance_score double")


# -- diabetes logistic regression ----------------------------------------------------

def logistic_training_rows(clean: DataFrame) -> DataFrame:
    rows = prepare.logistic_rows(prepare.with_targets(clean))
    return prepare.keyed_split(_labelled(rows, "diabetes_risk"))


def train_logistic(clean: DataFrame) -> PipelineModel:
    rows = _staged(logistic_training_rows(clean), [
        "record_id", "label", "split", "smk_stat_type_cd_text", *P.LOGISTIC_MEASUREMENTS,
        "drk_yn_num", "sex_num"])
    encoder = prepare.logistic_encoder(rows)
    return fit.fit_logistic(rows.filter(F.col("split") == "train"), encoder)


def stored_logistic(spark: SparkSession, clean: DataFrame, model_dir: str) -> PipelineModel:
    return registry.stored(spark, model_dir, "diabetes_logistic", lambda: train_logistic(clean))


def logistic_slots(model: PipelineModel) -> list[str]:
    return prepare.logistic_slot_names(PipelineModel(stages=model.stages[:-1]))


def diabetes_risk_logistic(spark: SparkSession, clean: DataFrame, model_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    model = stored_logistic(spark, clean, model_dir)
    test = logistic_training_rows(clean).filter(F.col("split") == "test")
    scored = fit.score(model, test).withColumn("label", F.col("diabetes_risk"))
    scored = ev.with_class_texts(scored, P.DIABETES_TRUTH_TEXT).withColumn(
        "probability_high_risk", ev.positive_probability("p"))
    feats = [*P.LOGISTIC_MEASUREMENTS, "smk_stat_type_cd", "drk_yn_num", "sex_num"]
    keep = ["record_id", "label", "prediction", "probability_high_risk", "label_text",
            "prediction_text", *feats]
    narrow = scored.select(*keep)
    if out_dir:
        narrow = _written(narrow)
        cols = ["record_id", "label_text", "prediction_text", "probability_high_risk", *feats]
        csv_export(ev.prediction_table(narrow, cols), os.path.join(out_dir, "predictions_full"))
        csv_export(ev.risk_summary(narrow), os.path.join(out_dir, "risk_summary"), single_file=True)
        csv_export(ev.confusion_matrix(narrow), os.path.join(out_dir, "confusion_matrix"), single_file=True)
        csv_export(ev.accuracy(narrow), os.path.join(out_dir, "accuracy"), single_file=True)
        csv_export_if_any(ev.misclassified(narrow, cols), os.path.join(out_dir, "misclassified_cases"))
        csv_export(logistic_coefficients_df(spark, model), os.path.join(out_dir, "feature_importance"),
                   single_file=True)
    return narrow.select("record_id", "label", "prediction", "probability_high_risk",
                         "label_text", "prediction_text")


def logistic_coefficients_df(spark: SparkSession, model: PipelineModel) -> DataFrame:
    rows = fit.logistic_coefficients(model, logistic_slots(model))
    return spark.createDataFrame(rows, "feature string, coefficient double, importance_score double")


# -- health segmentation mixture ------------------------------------------------------

def train_mixture(clean: DataFrame, attempts: int = 3) -> PipelineModel:
    """Fit the segmentation mixture.  A fit whose log-likelihood is below
    that of a single Gaussian on the same rows is refitted with the next
    seed (up to ``attempts`` seeds); the best fit is kept."""
    rows = _staged(prepare.mixture_rows(clean), [
        "record_id", *prepare.MIXTURE_NUMERIC, "smk_stat_type_cd_text", "drk_yn_text", "sex_text"])
    encoder = prepare.mixture_encoder(rows)
    staged = encoder.transform(rows).select("z").persist(StorageLevel.MEMORY_AND_DISK)
    baseline = fit.gaussian_log_likelihood(staged, "z")
    best, best_ll = None, float("-inf")
    for attempt in range(attempts):
        model = fit.fit_mixture(rows, encoder, seed=P.SEED + attempt)
        ll = fit.mixture_log_likelihood(model)
        if ll > best_ll:
            best, best_ll = model, ll
        if ll >= baseline:
            break
    staged.unpersist()
    return best


def stored_mixture(spark: SparkSession, clean: DataFrame, model_dir: str) -> PipelineModel:
    return registry.stored(spark, model_dir, "health_mixture", lambda: train_mixture(clean))


def health_segmentation_mixture(spark: SparkSession, clean: DataFrame, model_dir: str,
                                out_dir: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Assign every complete record to one of the mixture's clusters
    (numbered by descending weight) and export the cluster reports."""
    model = stored_mixture(spark, clean, model_dir)
    rows = prepare.mixture_rows(clean)
    assigned = fit.assign_clusters(model, rows)
    labels = ev.cluster_names(len(model.stages[-1].weights), names)
    assigned = ev.label_clusters(assigned, labels)
    raw = list(P.MIXTURE_SLOTS)
    narrow = assigned.select(
        "record_id", "cluster", "cluster_label", "max_probability",
        vector_to_array_col("z"), *raw)
    if out_dir:
        narrow = _written(narrow)
        csv_export(narrow.select("record_id", *raw, "cluster", "cluster_label"),
                   os.path.join(out_dir, "gmm_predictions_full"))
        csv_export(ev.cluster_summary(narrow), os.path.join(out_dir, "gmm_cluster_summary"),
                   single_file=True)
        csv_export(mixture_centroids_df(spark, model), os.path.join(out_dir, "gmm_centroids"),
                   single_file=True)
        csv_export(ev.silhouette(narrow), os.path.join(out_dir, "gmm_silhouette"), single_file=True)
    return narrow


def vector_to_array_col(name: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(name).alias(name)


def mixture_centroids_df(spark: SparkSession, model: PipelineModel) -> DataFrame:
    schema = "cluster int, " + ", ".join(f"{s} double" for s in P.MIXTURE_SLOTS)
    return spark.createDataFrame(fit.mixture_centroids(model), schema)


# -- batch scoring with stored models -------------------------------------------------

def publish_models(spark: SparkSession, clean: DataFrame, model_dir: str, published: str) -> None:
    """Train the three models on ``clean`` unless ``model_dir`` has them.  Publish
    the forest and the mixture under ``published``, where batch scoring finds them
    until the next call, and with the forest the share of its training records
    that it scores as high risk."""
    stored_logistic(spark, clean, model_dir)
    forest = stored_forest(spark, clean, model_dir)
    trained_on = forest_training_rows(clean).filter(F.col("split") == "train")
    high = fit.score(forest, trained_on).agg(
        pct(F.count_if(F.col("prediction") == 1), F.count(F.lit(1))).alias("pct")).first().pct
    registry.publish(spark, published, "cvd_forest", forest, baseline_pct=high)
    registry.publish(spark, published, "health_mixture", stored_mixture(spark, clean, model_dir))


def _forest_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Ingested rows with the forest's prediction.  Rows need every slot's
    source value; the stored indexes drop rows with unknown sex or smoking
    values."""
    feats = rows.withColumn("bmi", fx.bmi())
    kept = prepare.text_categories(prepare.complete(feats, prepare.FOREST_SOURCES),
                                   ["sex", "smk_stat_type_cd"]).withColumn("drk_yn_num", fx.drk_yn_num())
    return fit.score(model, kept)


def scoring_drift(model: PipelineModel, rows: DataFrame, baseline: float | None) -> DataFrame:
    """Per center and month of loading, how many ingested rows the forest scores,
    how many of them as high risk, and how far that share lies from ``baseline``
    (in percent).  The shares are null where no row could be scored."""
    month = F.trunc(fx.utc_date("loaded_at"), "month").alias("month")
    scored = _forest_scores(model, rows).groupBy("center_id", month).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1).alias("high"))
    counts = rows.groupBy("center_id", month).agg(F.count(F.lit(1)).alias("ingested_rows")) \
        .join(scored, ["center_id", "month"], "left")
    high_risk = F.when(F.col("scored") > 0, pct(F.col("high"), F.col("scored")))
    return counts.select(
        "center_id", "month", "ingested_rows", F.coalesce("scored", F.lit(0).cast("long")).alias("scored_rows"),
        F.coalesce("high", F.lit(0).cast("long")).alias("high_risk_rows"), high_risk.alias("high_risk_pct"),
        F.lit(baseline).cast("double").alias("baseline_pct"), (high_risk - F.lit(baseline)).alias("drift_points"))


def score_new_rows_forest(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score ingested rows with a stored forest."""
    return _forest_scores(model, rows).select(
        "file_id", "line_no", "prediction",
        ev.positive_probability("p").alias("probability_high_risk"),
        F.when(F.col("prediction") == 0, P.PREDICTION_TEXT[0]).otherwise(P.PREDICTION_TEXT[1])
        .alias("prediction_text"),
    )


def assign_new_rows(model: PipelineModel, rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Assign ingested rows with the first 13 mixture slots present to the
    stored mixture's clusters."""
    feats = rows.withColumn("bmi", fx.bmi())
    kept = prepare.text_categories(prepare.complete(feats, prepare.MIXTURE_NUMERIC),
                                   ["smk_stat_type_cd", "drk_yn", "sex"])
    assigned = fit.assign_clusters(model, kept)
    labels = ev.cluster_names(len(model.stages[-1].weights), names)
    return ev.label_clusters(assigned, labels).select(
        "file_id", "line_no", "cluster", "cluster_label", "max_probability")
