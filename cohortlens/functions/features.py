"""Column expressions for the derived check-up features.

Each function takes and returns ``Column`` objects, so it composes into
one projection that Catalyst collapses and whole-stage codegen compiles.
Missing inputs never raise: a missing measurement fails its flag test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import presets as P


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bmi(weight: Column | str = "weight", height: Column | str = "height") -> Column:
    """Body-mass index: kg over squared metres, height given in cm.

    Null when either input is null or the height is 0 (no division error).
    """
    metres = _c(height).cast("double") / F.lit(100.0)
    return F.try_divide(_c(weight).cast("double"), metres * metres)


def bmi_category(bmi_col: Column | str = "bmi") -> Column:
    """First matching BMI band; a missing BMI falls in the top band."""
    value = _c(bmi_col)
    expr = None
    for upper, name in P.BMI_BANDS:
        expr = F.when(value < upper, name) if expr is None else expr.when(value < upper, name)
    return expr.otherwise(P.BMI_TOP_BAND)


def age_group(age: Column | str = "age") -> Column:
    """Inclusive age bands; anything else (missing or under 20 too) is the top band."""
    value = _c(age)
    expr = None
    for lo, hi, name in P.AGE_BANDS:
        test = value.between(lo, hi)
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr.otherwise(P.AGE_TOP_BAND)


def flag(test: Column) -> Column:
    """1 when the test is true, else 0; a null test counts as false."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


def bp_high_flag(sbp: Column | str = "sbp", dbp: Column | str = "dbp") -> Column:
    return flag((_c(sbp) >= P.SBP_HIGH) | (_c(dbp) >= P.DBP_HIGH))


def blds_high_flag(blds: Column | str = "blds") -> Column:
    return flag(_c(blds) >= P.GLUCOSE_HIGH)


def liver_risk_flag(
    ast: Column | str = "sgot_ast", alt: Column | str = "sgot_alt", ggt: Column | str = "gamma_gtp"
) -> Column:
    return flag((_c(ast) > P.AST_HIGH) | (_c(alt) > P.ALT_HIGH) | (_c(ggt) > P.GGT_HIGH))


def lifestyle_group(
    smoking: Column | str = "smk_stat_type_cd", drinking: Column | str = "drk_yn"
) -> Column:
    """Smoking x drinking group; text compares exactly, anything else is UNKNOWN."""
    smk, drk = _c(smoking), _c(drinking)
    non_smoker = smk.isin(*P.NON_SMOKER_CODES)
    smoker = smk == P.SMOKER_CODE
    drinker = drk == P.DRINKER_CODE
    non_drinker = drk == P.NON_DRINKER_CODE
    return (
        F.when(non_smoker & non_drinker, P.LIFESTYLE_GROUPS[(False, False)])
        .when(non_smoker & drinker, P.LIFESTYLE_GROUPS[(False, True)])
        .when(smoker & non_drinker, P.LIFESTYLE_GROUPS[(True, False)])
        .when(smoker & drinker, P.LIFESTYLE_GROUPS[(True, True)])
        .otherwise(P.LIFESTYLE_UNKNOWN)
    )


def outside(col: Column | str, lower: float | None, upper: float | None) -> Column:
    """True when the value is strictly below ``lower`` or strictly above ``upper``.

    Null for a null value; wrap in :func:`flag` to turn that into 0.
    """
    value = _c(col)
    tests = []
    if lower is not None:
        tests.append(value < lower)
    if upper is not None:
        tests.append(value > upper)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def outlier_flags(rules=None) -> dict[str, Column]:
    """The outlier flag columns, by name, for ``df.withColumns``."""
    rules = P.OUTLIER_RULES if rules is None else rules
    return {name: flag(outside(src, lo, hi)) for name, src, lo, hi in rules}


def invalid(col: Column | str, lo: float, hi: float) -> Column:
    """True when a non-null value lies outside the inclusive range [lo, hi]; else false."""
    value = _c(col)
    return value.isNotNull() & ~value.between(lo, hi)


def heart_disease_risk(
    bp: Column | str = "bp_high_flag",
    glucose: Column | str = "blds_high_flag",
    liver: Column | str = "liver_risk_flag",
) -> Column:
    """Heart-risk target: 1 when any of the three risk flags is 1."""
    return flag((_c(bp) == 1) | (_c(glucose) == 1) | (_c(liver) == 1))


def diabetes_risk(blds: Column | str = "blds") -> Column:
    """Diabetes-risk target: 1 when fasting glucose is high (same rule as its flag)."""
    return blds_high_flag(blds)


def binary_code(col: Column | str, match: str, hit: float, miss: float) -> Column:
    """``hit`` when the text equals ``match`` exactly, else ``miss`` (null too), as DOUBLE."""
    return F.when(_c(col) == match, F.lit(float(hit))).otherwise(F.lit(float(miss)))


def sex_num(sex: Column | str = "sex") -> Column:
    """0.0 for exactly 'Female', 1.0 for anything else."""
    return binary_code(sex, P.FEMALE_CODE, 0.0, 1.0)


def drk_yn_num(drk: Column | str = "drk_yn") -> Column:
    """1.0 for exactly 'Y', 0.0 for anything else."""
    return binary_code(drk, P.DRINKER_CODE, 1.0, 0.0)


def category_text(col: Column | str, token: str = P.UNKNOWN_CATEGORY) -> Column:
    """The value as text (integers in decimal), with null replaced by ``token``."""
    return F.coalesce(_c(col).cast("string"), F.lit(token))


def feature_columns() -> dict[str, Column]:
    """The seven derived feature columns, by name, in table order."""
    return {
        "bmi": bmi(),
        "bmi_category": bmi_category(bmi()),
        "age_group": age_group(),
        "bp_high_flag": bp_high_flag(),
        "blds_high_flag": blds_high_flag(),
        "liver_risk_flag": liver_risk_flag(),
        "lifestyle_group": lifestyle_group(),
    }


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone
    (days since the epoch from the instant's microseconds)."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))
