"""Clean the records themselves, so that none drops out for its notation or a gap.

Text codes get one spelling, impossible values are voided, and a missing
measurement takes the median of the records of the same sex.  Cleaning a
harmonised table again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import features as fx
from cohortlens.schema import RAW_NAMES, RAW_TYPES
from cohortlens.session import ensure_checkpoint_dir

#: The measurements, whose gaps are filled.
MEASUREMENTS = RAW_NAMES[RAW_NAMES.index("age"):RAW_NAMES.index("gamma_gtp") + 1]
EVERYONE, UNKNOWN_SEX = "everyone", "unknown"


def standard_code(col: str, spellings: dict[str, Sequence[str]]) -> Column:
    """The code that the text spells, whatever its case and surrounding spaces; else null."""
    text = F.lower(F.trim(F.col(col)))
    return F.coalesce(*[F.when(text.isin(*known), code) for code, known in spellings.items()])


def exact_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The median per ``keys`` of values counted as ``value`` and ``n``: of N
    values, the ceil(N/2)-th smallest.

    Values are dealt to ranges, and only the range that holds a median is
    searched for it, so a key with very many different values needs no task of its own.
    """
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The stored rows fix which range each value is in.
    ranged = counts.repartitionByRange(ranges, *keys, "value").withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*keys)
    sizes = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("size")).select(
        *keys, "range", "size", F.sum("size").over(whole.orderBy("range")).alias("upto"),
        F.ceil(F.sum("size").over(whole) / 2).alias("middle"))
    searched = sizes.filter("upto >= middle and upto - size < middle").select(
        *keys, "range", (F.col("middle") - F.col("upto") + F.col("size")).alias("place"))
    reached = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return ranged.join(searched, [*keys, "range"]).withColumn("reached", reached).filter("reached >= place").groupBy(
        *keys).agg(F.min("value").alias("median"))


def _fillers(rows: DataFrame) -> DataFrame:
    """One row per sex, with the median of each measurement: of the records of that
    sex or, if none has a value, of all."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("measurement"), F.col(c).cast("double").alias("value"))
                                for c in MEASUREMENTS]))
    by_sex = rows.select(F.coalesce("sex", F.lit(UNKNOWN_SEX)).alias("who"), values).filter("value is not null").groupBy(
        "who", "measurement", "value").agg(F.count(F.lit(1)).alias("n"))
    both = by_sex.select("measurement", "value", "n", F.explode(F.array("who", F.lit(EVERYONE))).alias("who")).groupBy(
        "who", "measurement", "value").agg(F.sum("n").alias("n"))
    medians = exact_medians(both, ["who", "measurement"])

    def median(who: str) -> Column:
        return F.max(F.when(F.col("who") == who, F.col("median")))

    sexes = [*P.SEX_SPELLINGS, UNKNOWN_SEX]
    filled = medians.groupBy("measurement").agg(F.array(*[
        F.struct(F.lit(s).alias("who"), F.coalesce(median(s), median(EVERYONE)).alias("median")) for s in sexes]).alias("found"))
    return filled.select("measurement", F.inline("found")).groupBy("who").agg(*[
        F.max(F.when(F.col("measurement") == c, F.col("median"))).cast(RAW_TYPES[c]).alias(f"fill_{c}") for c in MEASUREMENTS])


def harmonize(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``record_id``, the 24 raw columns cleaned, ``changed_columns`` and the
    columns in ``keep``, one row per row of ``current``.

    Spellings of sex and drinking are unified, and unknown codes and values outside the plausible
    ranges become null.  Then each missing measurement is filled.  A measurement that no record has stays null.
    """
    cleaned = {
        "sex": standard_code("sex", P.SEX_SPELLINGS),
        "drk_yn": standard_code("drk_yn", P.DRINKING_SPELLINGS),
        "smk_stat_type_cd": F.when(F.col("smk_stat_type_cd").isin(*P.NON_SMOKER_CODES, P.SMOKER_CODE), F.col("smk_stat_type_cd")),
        **{c: F.when(~fx.invalid(c, lo, hi), F.col(c)) for c, lo, hi in P.VALID_RANGES},
    }
    rows = current.select("record_id", *keep, F.struct(*RAW_NAMES).alias("old"),
                          *[cleaned.get(c, F.col(c)).alias(c) for c in RAW_NAMES])
    # One row per sex.
    joined = rows.withColumn("who", F.coalesce("sex", F.lit(UNKNOWN_SEX))).join(F.broadcast(_fillers(rows)), "who", "left")
    filled = joined.select("record_id", *keep, "old", *[
        F.coalesce(c, f"fill_{c}").alias(c) if c in MEASUREMENTS else F.col(c) for c in RAW_NAMES])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in RAW_NAMES]))
    return filled.select("record_id", *RAW_NAMES, changed.alias("changed_columns"), *keep)
