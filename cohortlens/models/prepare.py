"""Feature preparation for the three models.

Frequency indexing, one-hot encoding and standardisation are fitted with
``pyspark.ml`` estimators: each fit is one distributed aggregate whose
result (a vocabulary, a mean and deviation per slot) is model-sized.
Vectors are exposed as ``ARRAY<DOUBLE>`` for reports and kept as ML
vectors for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import features as fx

# Source columns each forest slot needs (bmi needs height and weight, via bmi).
FOREST_SOURCES = [
    "gamma_gtp", "sgot_alt", "sbp", "dbp", "blds", "sgot_ast", "waistline", "triglyceride",
    "age", "sex", "drk_yn", "smk_stat_type_cd", "bmi",
]
MIXTURE_NUMERIC = P.MIXTURE_SLOTS[:13]


def with_targets(clean: DataFrame) -> DataFrame:
    """Add the heart-risk and diabetes-risk targets (INT 0/1)."""
    return clean.withColumns({
        "heart_disease_risk": fx.heart_disease_risk(),
        "diabetes_risk": fx.diabetes_risk(),
    })


def risk_targets(clean: DataFrame) -> DataFrame:
    return with_targets(clean).select("record_id", "heart_disease_risk", "diabetes_risk")


def binary_encodings(clean: DataFrame) -> DataFrame:
    return clean.select("record_id", fx.sex_num().alias("sex_num"), fx.drk_yn_num().alias("drk_yn_num"))


def category_index(clean: DataFrame, cols=("sex", "drk_yn", "smk_stat_type_cd")) -> DataFrame:
    """Frequency-ranked vocabularies: per column and value (null as
    'Unknown', codes as decimal text) its record count and index - 0 for
    the most frequent, ties by ascending text.  The ranking window runs over
    the aggregated (column, value) rows only."""
    items = [F.struct(F.lit(c).alias("column_name"), fx.category_text(c).alias("value")) for c in cols]
    g = clean.select(F.inline(F.array(*items))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("column_name").orderBy(F.col("records").desc(), F.col("value").asc())
    return g.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def text_categories(df: DataFrame, cols) -> DataFrame:
    """Add ``<col>_text``: the value as text with null as 'Unknown'."""
    return df.withColumns({f"{c}_text": fx.category_text(c) for c in cols})


def frequency_indexer(cols, outputs, handle_invalid: str = "error") -> StringIndexer:
    """Most frequent value gets 0, ties by ascending text."""
    return StringIndexer(inputCols=list(cols), outputCols=list(outputs),
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def complete(df: DataFrame, cols) -> DataFrame:
    """Rows with every listed column non-null."""
    cond = None
    for c in cols:
        t = F.col(c).isNotNull()
        cond = t if cond is None else cond & t
    return df.filter(cond)


# -- forest ---------------------------------------------------------------------------

def forest_rows(clean: DataFrame) -> DataFrame:
    """Complete rows for the forest, with the fixed drinking code and the
    category texts to index."""
    kept = complete(clean, FOREST_SOURCES)
    return text_categories(kept, ["sex", "smk_stat_type_cd"]).withColumn("drk_yn_num", fx.drk_yn_num())


def forest_encoder(rows: DataFrame, handle_invalid: str = "skip") -> PipelineModel:
    """Index sex and smoking code (fitted on ``rows``) and assemble the 13 slots."""
    indexer = frequency_indexer(["sex_text", "smk_stat_type_cd_text"],
                                ["sex_num", "smk_stat_type_cd_index"], handle_invalid).fit(rows)
    assembler = VectorAssembler(inputCols=P.FOREST_SLOTS, outputCol="features")
    return PipelineModel(stages=[indexer, assembler])


def forest_feature_vectors(clean: DataFrame) -> DataFrame:
    rows = forest_rows(clean)
    enc = forest_encoder(rows)
    return enc.transform(rows).select("record_id", vector_to_array("features").alias("features"))


# -- logistic -------------------------------------------------------------------------

def logistic_rows(clean: DataFrame) -> DataFrame:
    kept = complete(clean, P.LOGISTIC_MEASUREMENTS)
    return text_categories(kept, ["smk_stat_type_cd"]).withColumns({
        "drk_yn_num": fx.drk_yn_num(), "sex_num": fx.sex_num()})


def logistic_encoder(rows: DataFrame, handle_invalid: str = "skip") -> PipelineModel:
    """Index and one-hot the smoking code (last level dropped), then
    assemble measurements, the one-hot block, drinking and sex."""
    indexer = frequency_indexer(["smk_stat_type_cd_text"], ["smk_index"], handle_invalid).fit(rows)
    onehot = OneHotEncoder(inputCols=["smk_index"], outputCols=["smk_one_hot"], dropLast=True,
                           handleInvalid="error").fit(indexer.transform(rows))
    assembler = VectorAssembler(
        inputCols=[*P.LOGISTIC_MEASUREMENTS, "smk_one_hot", "drk_yn_num", "sex_num"],
        outputCol="features")
    return PipelineModel(stages=[indexer, onehot, assembler])


def logistic_slot_names(encoder: PipelineModel) -> list[str]:
    """Names of the logistic vector slots: the measurements, one
    'smk_stat_type_cd_<code>' per one-hot slot, 'drk_yn_num', 'sex_num'."""
    labels = encoder.stages[0].labelsArray[0]
    onehot = [f"smk_stat_type_cd_{v}" for v in labels[:-1]]
    return [*P.LOGISTIC_MEASUREMENTS, *onehot, "drk_yn_num", "sex_num"]


def smoking_one_hot(clean: DataFrame) -> DataFrame:
    """Each record's smoking index and its one-hot array (last level all zeros)."""
    rows = text_categories(clean, ["smk_stat_type_cd"])
    indexer = frequency_indexer(["smk_stat_type_cd_text"], ["smk_index"]).fit(rows)
    indexed = indexer.transform(rows)
    onehot = OneHotEncoder(inputCols=["smk_index"], outputCols=["_oh"], dropLast=True).fit(indexed)
    return onehot.transform(indexed).select(
        "record_id", "smk_index", vector_to_array("_oh").alias("smk_one_hot"))


def logistic_feature_vectors(clean: DataFrame) -> DataFrame:
    rows = logistic_rows(clean)
    enc = logistic_encoder(rows)
    return enc.transform(rows).select("record_id", vector_to_array("features").alias("features"))


# -- mixture --------------------------------------------------------------------------

def mixture_rows(clean: DataFrame) -> DataFrame:
    kept = complete(clean, MIXTURE_NUMERIC)
    return text_categories(kept, ["smk_stat_type_cd", "drk_yn", "sex"])


def mixture_encoder(rows: DataFrame, handle_invalid: str = "keep") -> PipelineModel:
    """Index the three categories, assemble 16 slots and standardise them
    (sample standard deviation; a constant slot becomes 0)."""
    indexer = frequency_indexer(
        ["smk_stat_type_cd_text", "drk_yn_text", "sex_text"],
        ["smk_stat_type_cd_num", "drk_yn_num", "sex_num"], handle_invalid).fit(rows)
    assembler = VectorAssembler(inputCols=P.MIXTURE_SLOTS, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="z", withMean=True, withStd=True)
    scaler_model = scaler.fit(assembler.transform(indexer.transform(rows)))
    return PipelineModel(stages=[indexer, assembler, scaler_model])


def mixture_standardized_features(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``record_id``, the standardised features ``z`` and the columns in ``keep``."""
    rows = mixture_rows(clean)
    enc = mixture_encoder(rows)
    return enc.transform(rows).select("record_id", vector_to_array("z").alias("z"), *keep)


# -- split and completeness -----------------------------------------------------------

def split_key_hash(key: str, seed: int) -> F.Column:
    """A uniform value in [0, 1) from the key and seed alone."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("long"))
    return F.pmod(h, F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)


def keyed_split(df: DataFrame, key: str = "record_id", train_share: float = P.TRAIN_SHARE,
                seed: int = P.SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') by a hash of the key: independent of
    partitioning and row order, so reruns agree."""
    return df.withColumn(
        "split", F.when(split_key_hash(key, seed) < train_share, "train").otherwise("test"))


def keyed_train_test_split(clean: DataFrame, train_share: float = P.TRAIN_SHARE,
                           seed: int = P.SEED) -> DataFrame:
    return keyed_split(clean.select("record_id"), "record_id", train_share, seed)


def complete_case_report(clean: DataFrame) -> DataFrame:
    """Per model, how many records have every input it needs."""
    def all_present(cols):
        cond = None
        for c in cols:
            t = F.col(c).isNotNull()
            cond = t if cond is None else cond & t
        return cond

    agg = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(all_present(FOREST_SOURCES)).alias("forest"),
        F.count_if(all_present(P.LOGISTIC_MEASUREMENTS)).alias("logistic"),
        F.count_if(all_present(MIXTURE_NUMERIC)).alias("mixture"),
    )
    items = [F.struct(F.lit(m).alias("model"), F.col(m).cast("long").alias("complete_rows"))
             for m in ("forest", "logistic", "mixture")]
    long = agg.select("total_rows", F.inline(F.array(*items)))
    return long.select(
        "model", "total_rows", "complete_rows",
        (F.col("total_rows") - F.col("complete_rows")).alias("dropped_rows"),
        F.try_divide(F.lit(100.0) * (F.col("total_rows") - F.col("complete_rows")),
                     F.col("total_rows").cast("double")).alias("dropped_pct"),
    )
