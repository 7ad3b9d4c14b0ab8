"""Forecast whether a person's smoking and drinking group changes by the next check-up.

Many changes are brief: a person who has smoked at most check-ups tends to smoke
again.  The forecast therefore sees how often they smoked and drank so far, besides
the present check-up.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.models import fit, prepare
from cohortlens.operators.harmonize import standard_code
from cohortlens.operators.sequence import next_in_order, running_totals
from cohortlens.session import ensure_checkpoint_dir

GROUPS = list(P.LIFESTYLE_GROUPS.values())
SMOKING = {f"smoking_{code}": code for code in (*P.NON_SMOKER_CODES, P.SMOKER_CODE)}
MEASURED = ["age", "hemoglobin", "gamma_gtp", "triglyceride"]
FEATURES = [*SMOKING, "drinks", "female", "checkups", "smoked", "drank", *MEASURED]


def _flag(test: Column) -> Column:
    return F.when(test, 1.0).otherwise(0.0)


def histories(clean: DataFrame) -> DataFrame:
    """Check-ups with a known lifestyle group and a place in a person's history, with the
    forecast's features.  A missing measurement counts as -1."""
    rows = clean.filter(F.col("person_id").isNotNull() & F.col("exam_ts").isNotNull()
                        & (F.col("lifestyle_group") != P.LIFESTYLE_UNKNOWN))
    smokes, drinks = F.col("smk_stat_type_cd") == P.SMOKER_CODE, F.col("drk_yn") == P.DRINKER_CODE
    summed = running_totals(rows, "person_id", ["exam_ts", "record_id"], {
        "checkups": F.lit(1), "smoker_checkups": smokes.cast("int"), "drinker_checkups": drinks.cast("int")})
    return summed.select(
        "person_id", "record_id", "exam_ts", "lifestyle_group",
        *[_flag(F.col("smk_stat_type_cd") == code).alias(name) for name, code in SMOKING.items()],
        _flag(drinks).alias("drinks"), _flag(standard_code("sex", P.SEX_SPELLINGS) == P.FEMALE_CODE).alias("female"),
        "checkups", (F.col("smoker_checkups") / F.col("checkups")).alias("smoked"),
        (F.col("drinker_checkups") / F.col("checkups")).alias("drank"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in MEASURED])


def lifestyle_pairs(rows: DataFrame) -> DataFrame:
    """Each of the :func:`histories` with the group at the person's next one, and
    ``split``, which keeps a person's pairs on one side."""
    pairs = next_in_order(rows, "person_id", ["exam_ts", "record_id"], ["record_id", "lifestyle_group"], keep=FEATURES)
    ensure_checkpoint_dir(rows.sparkSession)
    # Read by every pass of the learner, so paired only once.
    return prepare.keyed_split(pairs, "person_id").checkpoint()


def train(pairs: DataFrame) -> PipelineModel:
    """A random forest for the next group, on the pairs of the training persons."""
    label = F.array_position(F.array(*[F.lit(g) for g in GROUPS]), F.col("next_lifestyle_group")) - 1
    known = pairs.filter("split = 'train'").withColumn("label", label.cast("double"))
    return fit.fit_forest(known, PipelineModel(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features")]))


def forecasts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_group`` and ``change_probability``, that the next group is another."""
    groups = F.array(*[F.lit(g) for g in GROUPS])
    chances = vector_to_array("probability")
    # A group that no training pair moves to has no place in the model.
    stays = F.coalesce(F.get(chances, (F.array_position(groups, F.col("lifestyle_group")) - 1).cast("int")), F.lit(0.0))
    return model.transform(rows).withColumns({
        "predicted_group": F.get(groups, F.col("prediction").cast("int")),
        "change_probability": F.greatest(1 - stays, F.lit(0.0)).cast("float")})


def held_out_forecasts(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """The forecast for every pair of the held-out persons."""
    return forecasts(model, pairs.filter("split = 'test'")).select(
        "record_id", "next_record_id", F.col("lifestyle_group").alias("from_group"),
        F.col("next_lifestyle_group").alias("to_group"), "predicted_group", "change_probability")


def latest_forecasts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The forecast from every person's latest check-up."""
    # An aggregate, so a person's many check-ups meet as partial results only.
    latest = rows.groupBy("person_id").agg(F.max(F.struct("exam_ts", "record_id", "lifestyle_group", *FEATURES)).alias("latest"))
    return forecasts(model, latest.select("person_id", "latest.*")).select(
        "person_id", "record_id", "exam_ts", "lifestyle_group", "predicted_group", "change_probability")
