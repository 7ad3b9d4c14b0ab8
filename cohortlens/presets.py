"""Clinical thresholds, code lists, label texts and feature lists.

Everything here is data so that callers can pass other values to the
operators; the defaults are the ones the reports are defined with.
"""

from __future__ import annotations

# BMI bands: upper bounds (exclusive) in order, and the band for everything else
# (a missing BMI included).
BMI_BANDS: list[tuple[float, str]] = [
    (18.5, "UNDERWEIGHT"),
    (25.0, "NORMAL"),
    (30.0, "OVERWEIGHT"),
]
BMI_TOP_BAND = "OBESE"

# Age bands: inclusive ranges, and the band for everything else (missing age too).
AGE_BANDS: list[tuple[int, int, str]] = [
    (20, 34, "20-34"),
    (35, 49, "35-49"),
    (50, 64, "50-64"),
]
AGE_TOP_BAND = "65+"

# Risk flag thresholds.
SBP_HIGH = 140          # systolic >= 140 mmHg
DBP_HIGH = 90           # diastolic >= 90 mmHg
GLUCOSE_HIGH = 126      # fasting glucose >= 126 mg/dL
AST_HIGH = 40           # AST > 40 IU/L
ALT_HIGH = 40           # ALT > 40 IU/L
GGT_HIGH = 60           # gamma-GTP > 60 IU/L

# Smoking codes: 1 never and 2 former count as non-smokers, 3 is a current smoker.
NON_SMOKER_CODES = (1, 2)
SMOKER_CODE = 3
DRINKER_CODE = "Y"
NON_DRINKER_CODE = "N"

# Lifestyle groups by (smoker?, drinker?), plus the group for anything else.
LIFESTYLE_GROUPS = {
    (False, False): "NS_ND",
    (False, True): "NS_D",
    (True, False): "S_ND",
    (True, True): "S_D",
}
LIFESTYLE_UNKNOWN = "UNKNOWN"

# Outlier rules: flag column -> (source column, lower bound or None, upper bound or None).
# A value strictly below the lower or strictly above the upper bound is an outlier.
OUTLIER_RULES: list[tuple[str, str, float | None, float | None]] = [
    ("weight_outlier_flag", "weight", 30, 200),
    ("sbp_outlier_flag", "sbp", None, 250),
    ("dbp_outlier_flag", "dbp", None, 150),
    ("blds_outlier_flag", "blds", 40, 400),
    ("ast_outlier_flag", "sgot_ast", None, 1000),
    ("alt_outlier_flag", "sgot_alt", None, 1000),
    ("ggtp_outlier_flag", "gamma_gtp", None, 600),
]

# Plausible ranges (inclusive); values outside are invalid.
VALID_RANGES: list[tuple[str, float, float]] = [
    ("age", 20, 100),
    ("height", 120, 220),
    ("weight", 30, 200),
    ("sbp", 60, 260),
    ("dbp", 30, 150),
    ("blds", 40, 400),
]

# Columns profiled for missing values, and the text columns where '' is also missing.
MISSING_COLUMNS = [
    "sex", "age", "height", "weight", "sbp", "dbp", "blds",
    "sgot_ast", "sgot_alt", "gamma_gtp", "smk_stat_type_cd", "drk_yn",
]
EMPTY_IS_MISSING = ("sex", "drk_yn")

# Columns whose smallest and largest values are reported.
RANGE_COLUMNS = [
    "age", "height", "weight", "sbp", "dbp", "blds", "sgot_ast", "sgot_alt", "gamma_gtp",
]

# Standard text codes; anything else (not null) is a variant.
STANDARD_CODES = {"sex": ("Male", "Female"), "drk_yn": ("Y", "N")}

# Spellings of each standard code, in lower case.
SEX_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}
DRINKING_SPELLINGS = {"Y": ("y", "yes"), "N": ("n", "no")}

# Fixed binary encodings: sex 'Female' -> 0 else 1; drinking 'Y' -> 1 else 0.
FEMALE_CODE = "Female"

# Token that stands for a missing category before frequency indexing.
UNKNOWN_CATEGORY = "Unknown"

# Class texts of the scored reports.
CVD_TRUTH_TEXT = ("Low CVD Risk", "High CVD Risk")
DIABETES_TRUTH_TEXT = ("Low Diabetes Risk", "High Diabetes Risk")
PREDICTION_TEXT = ("Low Risk", "High Risk")

# Grade bands: (lower bound, status) checked in order, then the fallback status.
ACCURACY_GRADES = [(0.85, "excellent"), (0.70, "acceptable")]
ACCURACY_FALLBACK = "low"
SILHOUETTE_GRADES = [(0.5, "strong"), (0.3, "moderate")]
SILHOUETTE_FALLBACK = "weak"

# Feature slots of the three models, in vector order.
FOREST_SLOTS = [
    "gamma_gtp", "sgot_alt", "sbp", "dbp", "blds", "sgot_ast", "waistline", "triglyceride",
    "age", "sex_num", "drk_yn_num", "smk_stat_type_cd_index", "bmi",
]
LOGISTIC_MEASUREMENTS = [
    "age", "bmi", "waistline", "sbp", "dbp", "blds", "hdl_chole", "triglyceride",
    "hemoglobin", "urine_protein", "gamma_gtp",
]
MIXTURE_SLOTS = [
    "age", "bmi", "waistline", "sbp", "dbp", "blds", "tot_chole", "hdl_chole", "ldl_chole",
    "triglyceride", "sgot_ast", "sgot_alt", "gamma_gtp",
    "smk_stat_type_cd_num", "drk_yn_num", "sex_num",
]

# Model settings.
FOREST_TREES = 100
FOREST_DEPTH = 5
MIXTURE_K = 3
SEED = 42
TRAIN_SHARE = 0.8

# Measurements whose pairwise correlations are reported, in order.
CORRELATION_COLUMNS = [
    "age", "bmi", "waistline", "sbp", "dbp", "blds", "tot_chole", "hdl_chole", "ldl_chole",
    "triglyceride", "sgot_ast", "sgot_alt", "gamma_gtp",
]

# Measurements whose percentiles are reported per lifestyle group.
PERCENTILE_COLUMNS = ["sbp", "dbp", "blds", "bmi", "triglyceride", "gamma_gtp"]
PERCENTILES = (0.25, 0.5, 0.75, 0.95)

# A check-up loaded more than this many days after the exam is late.
LATE_DAYS = 60
