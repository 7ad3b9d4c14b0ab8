"""Column layout of the check-up tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 raw check-up columns, in file order, with their SQL types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("sex", "string"),
    ("age", "int"),
    ("height", "int"),
    ("weight", "double"),
    ("waistline", "double"),
    ("sight_left", "double"),
    ("sight_right", "double"),
    ("hear_left", "int"),
    ("hear_right", "int"),
    ("sbp", "int"),
    ("dbp", "int"),
    ("blds", "int"),
    ("tot_chole", "int"),
    ("hdl_chole", "int"),
    ("ldl_chole", "int"),
    ("triglyceride", "int"),
    ("hemoglobin", "double"),
    ("urine_protein", "int"),
    ("serum_creatinine", "double"),
    ("sgot_ast", "int"),
    ("sgot_alt", "int"),
    ("gamma_gtp", "int"),
    ("smk_stat_type_cd", "int"),
    ("drk_yn", "string"),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_TYPES: dict[str, str] = dict(RAW_COLUMNS)

# Bookkeeping columns that accompany the raw values in the loaded table.
LOAD_COLUMNS: list[str] = [
    "record_id", "version", "person_id", "center_id", "file_id", "exam_ts", "loaded_at",
]

# Columns the feature step appends, in order.
FEATURE_COLUMNS: list[str] = [
    "bmi", "bmi_category", "age_group",
    "bp_high_flag", "blds_high_flag", "liver_risk_flag", "lifestyle_group",
]

# Columns the outlier step appends, in order.
OUTLIER_COLUMNS: list[str] = [
    "weight_outlier_flag", "sbp_outlier_flag", "dbp_outlier_flag", "blds_outlier_flag",
    "ast_outlier_flag", "alt_outlier_flag", "ggtp_outlier_flag",
]

FEATURE_TABLE_COLUMNS: list[str] = ["record_id", *RAW_NAMES, *FEATURE_COLUMNS]
CLEAN_TABLE_COLUMNS: list[str] = [*FEATURE_TABLE_COLUMNS, *OUTLIER_COLUMNS]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
}


def raw_struct() -> T.StructType:
    """The 24-column raw schema as a Spark ``StructType`` (all nullable)."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in RAW_COLUMNS])
