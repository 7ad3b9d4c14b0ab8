"""Exploratory reports: distributions, correlations, percentiles, cohorts,
distinct persons and lifestyle transitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import features as fx
from cohortlens.functions.labels import pct, value_text
from cohortlens.operators.sequence import next_in_order
from cohortlens.operators.summaries import RISK_FLAGS, share_of_total
from cohortlens.session import ensure_checkpoint_dir


def value_distribution(current: DataFrame, cols=("age", "smk_stat_type_cd", "drk_yn"),
                       bin_width: dict | None = None) -> DataFrame:
    """Count and share of every value (null included) of each column.

    ``bin_width`` maps a numeric column to a bin width; its values are then
    reported as the lower edge of their bin (``floor(x / w) * w``).
    """
    widths = bin_width or {}

    def shown(c):
        if c in widths:
            w = widths[c]
            return value_text(F.floor(F.col(c) / F.lit(w)) * F.lit(w))
        return value_text(c)

    items = [F.struct(F.lit(c).alias("column_name"), shown(c).alias("value")) for c in cols]
    g = current.select(F.inline(F.array(*items))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records"))
    return share_of_total(g, "records", "pct", within=["column_name"])


def pairwise_correlations(clean: DataFrame, cols=None) -> DataFrame:
    """Pearson correlation of every column pair, overall and per heart-risk group,
    over the rows that have both values (NaN counts as missing).

    Each batch of rows gives one small matrix of counts, means and centred sums of
    products, from which missing values are masked out.  The matrices merge exactly
    (within-batch plus between-batch terms), so a row is never copied into its
    pairs.  ``r`` is null when fewer than two rows qualify or a column is constant.
    """
    cols = P.CORRELATION_COLUMNS if cols is None else list(cols)
    ensure_checkpoint_dir(clean.sparkSession)
    high = F.when(fx.heart_disease_risk() == 1, "high").otherwise("low")
    parts = clean.select(high.alias("group_name"), *[F.col(c).cast("double") for c in cols]).mapInArrow(
        _pair_moments(cols), f"group_name string, x string, y string, n long, {', '.join(f'{m} double' for m in _MOMENTS)}")
    # A few hundred rows per batch of input, read by both aggregates below.
    parts = parts.checkpoint().withColumn("group_name", F.explode(F.array("group_name", F.lit("all"))))
    keys = ["group_name", "x", "y"]
    means = parts.groupBy(keys).agg(F.sum("n").alias("total"), *[
        F.coalesce(F.try_divide(F.sum(F.col("n") * F.col(m)), F.sum("n")), F.lit(0.0)).alias(f"all_{m}") for m in ("mx", "my")])
    dx, dy = F.col("mx") - F.col("all_mx"), F.col("my") - F.col("all_my")
    # One row per group and pair of columns.
    merged = parts.join(F.broadcast(means), keys).groupBy(*keys, F.col("total").alias("n")).agg(
        F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"), F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("varied"))
    return merged.select(*keys, "n", F.when(
        (F.col("n") >= 2) & F.col("varied"), F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))).alias("r"))


# Means, centred sums of squares and products, and ranges of a pair of columns.
_MOMENTS = ("mx", "my", "xx", "yy", "xy", "low_x", "high_x", "low_y", "high_y")


def _pair_moments(cols: list[str]):
    """Per batch and risk group, the moments of all column pairs."""
    left, right = np.triu_indices(len(cols), 1)
    names = np.array(cols, dtype=object)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist())
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]])
            for group in np.unique(groups):
                v = values[groups == group]
                there = ~np.isnan(v)
                known = there.astype(float)
                # Sums are taken around the batch's means, which keeps them exact.
                centre = np.where(there, v, 0).sum(0) / np.maximum(known.sum(0), 1)
                c = np.where(there, v - centre, 0)
                n, total, square = known.T @ known, c.T @ known, (c * c).T @ known
                mean = total / np.maximum(n, 1)
                spread, product = square - total * mean, c.T @ c - total * mean.T
                low, high = (np.array([pick(np.where(there & there[:, [j]], v, worst), axis=0) for j in range(len(cols))]).T
                             for pick, worst in ((np.min, np.inf), (np.max, -np.inf)))
                mean = mean + centre[:, None]
                out = [m[i, j] for m in (mean, spread) for i, j in ((left, right), (right, left))]
                out += [product[left, right], low[left, right], high[left, right], low[right, left], high[right, left]]
                yield pa.record_batch([pa.array([group] * len(left)), pa.array(names[left]), pa.array(names[right]),
                                       pa.array(n[left, right].astype(np.int64)), *map(pa.array, out)],
                                      ["group_name", "x", "y", "n", *_MOMENTS])

    return moments


def high_risk_profile(clean: DataFrame) -> DataFrame:
    """Age mix of the high heart-risk cohort and its smoker and drinker shares."""
    cohort = clean.filter(fx.heart_disease_risk() == 1)
    g = cohort.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("smk_stat_type_cd") == P.SMOKER_CODE).alias("_smk"),
        F.count_if(F.col("drk_yn") == P.DRINKER_CODE).alias("_drk"),
    )
    g = share_of_total(g, "records", "pct_of_cohort")
    return g.select(
        "age_group", "records", "pct_of_cohort",
        pct(F.col("_smk"), F.col("records")).alias("smoker_pct"),
        pct(F.col("_drk"), F.col("records")).alias("drinker_pct"),
    )


def measurement_percentiles(clean: DataFrame, cols=None, by: str = "lifestyle_group",
                            accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 95th percentile of each measurement per group.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task (partial aggregation, bounded memory); with ``accuracy`` 10000 the
    rank error is at most n/10000.  ``n`` is the exact non-null count.
    """
    cols = P.PERCENTILE_COLUMNS if cols is None else list(cols)
    items = [F.struct(F.lit(c).alias("measurement"), F.col(c).cast("double").alias("v")) for c in cols]
    long = clean.select(by, F.inline(F.array(*items))).filter(F.col("v").isNotNull())
    qs = F.percentile_approx("v", list(P.PERCENTILES), accuracy)
    g = long.groupBy(by, "measurement").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in P.PERCENTILES]
    return g.select(by, "measurement", "n",
                    *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def distinct_persons_per_center(checkups: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct persons per center and exam year, and over all years.

    One HLL sketch (DataSketches, ``lg_k`` 14: about 0.8% relative error,
    exact for small counts) per (center, year), built with partial
    aggregation; the all-years figure unions the yearly sketches, so the
    check-ups are scanned once and no distinct set is shuffled.
    """
    yearly = checkups.groupBy("center_id", fx.utc_year("exam_ts").alias("exam_year")).agg(
        F.hll_sketch_agg("person_id", lg_k).alias("_sk"))
    per_year = yearly.select(
        "center_id", F.lit(False).alias("all_years"), "exam_year",
        F.hll_sketch_estimate("_sk").alias("persons_estimate"))
    overall = yearly.groupBy("center_id").agg(F.hll_union_agg("_sk").alias("_sk")).select(
        "center_id", F.lit(True).alias("all_years"), F.lit(None).cast("int").alias("exam_year"),
        F.hll_sketch_estimate("_sk").alias("persons_estimate"))
    return per_year.unionByName(overall)


def person_lifestyle_transitions(clean: DataFrame) -> DataFrame:
    """Counts of moves between lifestyle groups from one check-up of a person
    to their next (ordered by exam time, then record id)."""
    rows = clean.filter(F.col("person_id").isNotNull() & F.col("exam_ts").isNotNull()).select(
        "person_id", "exam_ts", "record_id", "lifestyle_group")
    pairs = next_in_order(rows, "person_id", ["exam_ts", "record_id"], ["lifestyle_group"])
    return pairs.groupBy(
        F.col("lifestyle_group").alias("from_group"),
        F.col("next_lifestyle_group").alias("to_group"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def risk_onset_by_lifestyle(clean: DataFrame) -> DataFrame:
    """How often people free of a risk have it at their next check-up, per
    lifestyle group and 100 years of follow-up.

    A pair of consecutive check-ups counts for each risk that the earlier one
    does not show.  The rate is null when no time lies between the pairs.
    """
    flags = [flag for flag, _ in RISK_FLAGS]
    rows = clean.filter(F.col("person_id").isNotNull() & F.col("exam_ts").isNotNull())
    pairs = next_in_order(rows, "person_id", ["exam_ts", "record_id"], ["exam_ts", "lifestyle_group", *flags])
    micros = F.unix_micros("next_exam_ts") - F.unix_micros("exam_ts")
    risks = F.array(*[F.struct(F.lit(risk).alias("risk"), F.col(flag).alias("before"), F.col(f"next_{flag}").alias("after"))
                      for flag, risk in RISK_FLAGS])
    long = pairs.select("lifestyle_group", (micros / F.lit(365.25 * 86_400e6)).alias("gap"), F.inline(risks))
    return long.filter("before = 0").groupBy("lifestyle_group", "risk").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("after") == 1).alias("onsets"), F.sum("gap").alias("years"),
    ).withColumn("onsets_per_100_years", F.when(F.col("years") > 0, 100.0 * F.col("onsets") / F.col("years")))


def exam_day_counts(checkups: DataFrame) -> DataFrame:
    """Records per center and exam day (UTC).  A record counts once, by its
    highest version that has an exam time."""
    latest = checkups.filter(F.col("exam_ts").isNotNull()).groupBy("record_id").agg(
        F.max(F.struct("version", "center_id", fx.utc_date("exam_ts").alias("exam_day"))).alias("latest"))
    return latest.groupBy("latest.center_id", "latest.exam_day").agg(F.count(F.lit(1)).alias("records"))
