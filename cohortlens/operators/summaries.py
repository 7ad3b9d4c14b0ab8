"""Population and group summaries of the clean table.

All reports are single aggregates: Spark computes a partial aggregate in
every input task (so a hot group such as a very large center is combined
map-side), exchanges one row per group and task, and finishes with a final
aggregate.  Shares of a total are taken over the already-aggregated rows
with a window, which never touches the record-level data again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct

# Risk flags and the prefixes of the columns that report them.
RISK_FLAGS = [
    ("bp_high_flag", "bp_high"),
    ("blds_high_flag", "blds_high"),
    ("liver_risk_flag", "liver_risk"),
]


def flagged_sum(flag: str) -> Column:
    """Number of rows whose flag is 1; null (not 0) when there are none."""
    return F.sum(F.when(F.col(flag) == 1, F.lit(1))).cast("long")


def flagged_count(flag: str) -> Column:
    """Number of rows whose flag is 1; 0 when there are none."""
    return F.count_if(F.col(flag) == 1).cast("long")


def population_means(clean: DataFrame, cols=("sbp", "dbp", "blds", "bmi")) -> DataFrame:
    """Means of the non-null values of ``cols`` and the row count."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cols]
    return clean.agg(*aggs, F.count(F.lit(1)).alias("total_rows"))


def risk_prevalence(clean: DataFrame) -> DataFrame:
    """Count and share of rows with each risk flag; null count and share
    when no row has the flag."""
    names = [("bp_high_flag", "high_bp"), ("blds_high_flag", "high_blds"),
             ("liver_risk_flag", "liver_risk")]
    agg = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[flagged_sum(f).alias(f"{n}_count") for f, n in names],
    )
    out = [F.col("total_rows")]
    for _, n in names:
        out += [F.col(f"{n}_count"), pct(F.col(f"{n}_count"), F.col("total_rows")).alias(f"{n}_pct")]
    return agg.select(*out)


def group_counts(clean: DataFrame, by: str | list[str] = "lifestyle_group",
                 name: str = "people") -> DataFrame:
    keys = [by] if isinstance(by, str) else list(by)
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_prevalence(
    clean: DataFrame,
    by: str | list[str] = "lifestyle_group",
    count_name: str | None = None,
    zero_when_none: bool = False,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Share (0-100) of rows in each group with each risk flag.

    With ``zero_when_none`` a group without flagged rows reports 0, else
    null.  ``count_name`` adds the group size under that name; ``extra``
    adds more aggregate columns.
    """
    keys = [by] if isinstance(by, str) else list(by)
    counter = flagged_count if zero_when_none else flagged_sum
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [counter(f).alias(f"_{p}") for f, p in RISK_FLAGS]
    aggs += extra or []
    g = clean.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols += [pct(F.col(f"_{p}"), F.col("_n")).alias(f"{p}_pct") for _, p in RISK_FLAGS]
    extra_names = [c for c in g.columns if c not in keys and not c.startswith("_")]
    return g.select(*cols, *extra_names)


def group_means(clean: DataFrame, by: str | list[str] = "lifestyle_group",
                cols=("bmi",)) -> DataFrame:
    keys = [by] if isinstance(by, str) else list(by)
    return clean.groupBy(*keys).agg(*[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cols])


def unpivot_dims(df: DataFrame, dims, name: str = "dimension",
                 value: str = "group_value", keep: list[str] | None = None) -> DataFrame:
    """One row per input row and dimension: (name, the value as text, keep...).

    A narrow projection (``inline`` of an array of structs), so a report over
    several dimensions reads the table once and aggregates once.
    """
    keep = keep or []
    pairs = [F.struct(F.lit(d).alias(name), F.col(d).cast("string").alias(value)) for d in dims]
    return df.select(*keep, F.inline(F.array(*pairs)))


def demographic_summary(clean: DataFrame, dims=("age_group", "sex")) -> DataFrame:
    """Size, risk prevalence and mean BMI per value of each dimension, from
    one scan and one aggregate."""
    flags = [f for f, _ in RISK_FLAGS]
    long = unpivot_dims(clean, dims, keep=[*flags, "bmi"])
    g = group_prevalence(
        long, ["dimension", "group_value"], count_name="people",
        extra=[F.avg(F.col("bmi").cast("double")).alias("avg_bmi")],
    )
    return g


def share_of_total(agg: DataFrame, count_col: str, name: str,
                   within: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 100 * count / (sum of counts [within groups]) over
    aggregated rows (one row per group, so the window input is small)."""
    w = Window.partitionBy(*(within or []))
    return agg.withColumn(name, pct(F.col(count_col), F.sum(count_col).over(w)))


def risk_flag_combinations(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("bp_high_flag", "blds_high_flag", "liver_risk_flag").agg(
        F.count(F.lit(1)).alias("records"))
    return share_of_total(g, "records", "pct")


def age_lifestyle_prevalence(clean: DataFrame) -> DataFrame:
    return group_prevalence(clean, ["age_group", "lifestyle_group"], count_name="people")


def center_risk_prevalence(clean: DataFrame, centers: DataFrame) -> DataFrame:
    """Prevalence per center, named from the center list.

    Records are aggregated per center first; only the per-center rows meet
    the center list, so the join never sees record-level data.
    """
    g = group_prevalence(clean, "center_id", count_name="records", zero_when_none=True)
    names = centers.select("center_id", "region", "center_name")
    return g.join(names, "center_id", "left").select(
        "center_id", "region", "center_name", "records",
        "bp_high_pct", "blds_high_pct", "liver_risk_pct",
    )


def region_risk_prevalence(clean: DataFrame, centers: DataFrame) -> DataFrame:
    """Prevalence and lifestyle mix per region of the record's center.

    Two-level aggregation: counts per center, then a join of those few rows
    to the center list and a second aggregate per region.
    """
    per_center = clean.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[flagged_count(f).alias(p) for f, p in RISK_FLAGS],
        F.count_if(F.col("smk_stat_type_cd") == 3).alias("smokers"),
        F.count_if(F.col("drk_yn") == "Y").alias("drinkers"),
    )
    regions = centers.select("center_id", "region")
    joined = per_center.join(regions, "center_id", "left")
    g = joined.groupBy("region").agg(
        F.sum("n").alias("records"),
        *[F.sum(p).alias(p) for _, p in RISK_FLAGS],
        F.sum("smokers").alias("smokers"),
        F.sum("drinkers").alias("drinkers"),
    )
    return g.select(
        "region", F.col("records").cast("long").alias("records"),
        *[pct(F.col(p), F.col("records")).alias(f"{p}_pct") for _, p in RISK_FLAGS],
        pct(F.col("smokers"), F.col("records")).alias("smoker_pct"),
        pct(F.col("drinkers"), F.col("records")).alias("drinker_pct"),
    )


def yearly_risk_trend(clean: DataFrame) -> DataFrame:
    """Prevalence per exam year (UTC) and lifestyle group."""
    with_year = clean.withColumn("exam_year", fx.utc_year("exam_ts"))
    return group_prevalence(with_year, ["exam_year", "lifestyle_group"], count_name="records",
                            zero_when_none=True)


def bmi_category_by_sex(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("sex", "bmi_category").agg(F.count(F.lit(1)).alias("records"))
    return share_of_total(g, "records", "pct_within_sex", within=["sex"])


def smoking_by_drinking_codes(current: DataFrame) -> DataFrame:
    g = current.groupBy("smk_stat_type_cd", "drk_yn").agg(F.count(F.lit(1)).alias("records"))
    return share_of_total(g, "records", "pct")


def bmi_category_risk_prevalence(clean: DataFrame) -> DataFrame:
    """Records and the three risk prevalences (0 when none) per BMI band."""
    return group_prevalence(clean, "bmi_category", count_name="records", zero_when_none=True)


def sort_report(df: DataFrame, by: str, descending: bool = False, name: str | None = None,
                one_task: bool = False) -> DataFrame:
    """Order a (small) report by ``by``, ascending or descending, with
    ``name`` as the tie-break so the order is repeatable.  With ``one_task`` the
    rows end up in one partition, which keeps their order in an exported file."""
    key = F.col(by).desc() if descending else F.col(by).asc()
    keys = [key, *([F.col(name).asc()] if name else [])]
    return df.coalesce(1).sortWithinPartitions(*keys) if one_task else df.orderBy(*keys)
