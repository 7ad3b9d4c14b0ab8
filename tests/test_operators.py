"""Operators checked against brute force on small rows the tests build."""

from __future__ import annotations

import math
import random

import pytest

from cohortlens import evaluation as ev
from cohortlens.functions import features as fx
from cohortlens.operators.sequence import next_in_order


def test_next_in_order_matches_sorted_pairs_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # one hot group holding most rows, several small ones, a null group
    for i in range(3000):
        rows.append((1, i * 3 + rng.randint(0, 2), f"v{i}"))
    for g in range(2, 40):
        for i in range(rng.randint(1, 6)):
            rows.append((g, i, f"g{g}-{i}"))
    rows.append((None, 5, "nullgroup"))
    df = spark.createDataFrame(rows, "g long, t long, v string")
    got = next_in_order(df, "g", ["t"], ["v"], partitions=8)
    got_pairs = sorted((r.g, r.v, r.next_v) for r in got.collect())
    expected = []
    by_group: dict = {}
    for g, t, v in rows:
        if g is not None:
            by_group.setdefault(g, []).append((t, v))
    for g, items in by_group.items():
        items.sort()
        expected += [(g, a[1], b[1]) for a, b in zip(items, items[1:])]
    assert got_pairs == sorted(expected)


def test_silhouette_matches_brute_force(spark):
    rng = random.Random(3)
    pts = []
    for c, centre in enumerate([(0, 0), (5, 5), (0, 6)]):
        for _ in range(25 if c else 1 + 30):
            pts.append((c, [centre[0] + rng.gauss(0, 1), centre[1] + rng.gauss(0, 1)]))
    pts.append((3, [20.0, 20.0]))  # a single-member cluster scores 0
    df = spark.createDataFrame([(c, z) for c, z in pts], "cluster int, z array<double>")
    got = ev.silhouette(df).first()

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    clusters: dict = {}
    for c, z in pts:
        clusters.setdefault(c, []).append(z)
    total = 0.0
    for c, z in pts:
        own = clusters[c]
        if len(own) == 1:
            continue
        a = sum(d2(z, y) for y in own) / (len(own) - 1)
        b = min(sum(d2(z, y) for y in ys) / len(ys) for k, ys in clusters.items() if k != c)
        total += (b - a) / max(a, b)
    assert math.isclose(got.silhouette, total / len(pts), rel_tol=1e-9)
    expected_status = "strong" if got.silhouette >= 0.5 else "moderate" if got.silhouette >= 0.3 else "weak"
    assert got.status == expected_status


def test_silhouette_single_cluster_is_null(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [2.0])], "cluster int, z array<double>")
    assert ev.silhouette(df).first().silhouette is None


def test_feature_edges(spark):
    rows = [(45.0, 150, 30, 139, 89, 125, 40, 40, 60, 2, "N"),
            (70.0, 0, 19, 140, None, 126, 41, 40, 60, 1, "y"),
            (None, 170, None, None, 90, None, None, None, 61, None, "N")]
    df = spark.createDataFrame(rows, "weight double, height int, age int, sbp int, dbp int, blds int, "
                                     "sgot_ast int, sgot_alt int, gamma_gtp int, smk_stat_type_cd int, drk_yn string")
    out = df.select(
        fx.bmi().alias("bmi"), fx.bmi_category(fx.bmi()).alias("cat"), fx.age_group().alias("ag"),
        fx.bp_high_flag().alias("bp"), fx.blds_high_flag().alias("gl"), fx.liver_risk_flag().alias("lv"),
        fx.lifestyle_group().alias("lg")).collect()
    assert out[0].bmi == pytest.approx(20.0) and out[0].cat == "NORMAL" and out[0].ag == "20-34"
    assert (out[0].bp, out[0].gl, out[0].lv, out[0].lg) == (0, 0, 0, "NS_ND")
    assert out[1].bmi is None and out[1].cat == "OBESE" and out[1].ag == "65+"
    assert (out[1].bp, out[1].gl, out[1].lv, out[1].lg) == (1, 1, 1, "UNKNOWN")
    assert out[2].cat == "OBESE" and out[2].ag == "65+"
    assert (out[2].bp, out[2].gl, out[2].lv, out[2].lg) == (1, 0, 1, "UNKNOWN")


def test_binned_distribution_and_sorting(spark):
    from cohortlens.operators.explore import value_distribution
    from cohortlens.operators.summaries import sort_report

    df = spark.createDataFrame([(21,), (24,), (37,), (None,)], "age int")
    got = {(r.value, r.records) for r in value_distribution(df, ["age"], {"age": 10}).collect()}
    assert got == {("20", 2), ("30", 1), (None, 1)}
    rep = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "feature string, score double")
    assert [r.feature for r in sort_report(rep, "score", True, "feature").collect()] == ["c", "a", "b"]


def test_utc_dates_ignore_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from cohortlens.functions.features import utc_date, utc_year

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1,)], "x int").select(
            F.timestamp_micros(F.lit(1704067200000000 - 1)).alias("ts"))  # 2023-12-31T23:59:59.999999Z
        r = df.select(utc_date("ts").alias("d"), utc_year("ts").alias("y")).first()
        assert r.d == dt.date(2023, 12, 31) and r.y == 2023
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_correlations_merge_groups_and_null_on_constant(spark):
    from cohortlens.operators.explore import pairwise_correlations

    rows = []
    for i in range(40):
        high = 1 if i % 3 == 0 else 0
        rows.append((high, 0, 0, float(i), float(2 * i + (i % 5)), 7.0, None if i == 5 else float(i % 7)))
    df = spark.createDataFrame(rows, "bp_high_flag int, blds_high_flag int, liver_risk_flag int, "
                                     "a double, b double, c double, d double")
    got = {(r.group_name, r.x, r.y): (r.n, r.r)
           for r in pairwise_correlations(df, ["a", "b", "c", "d"]).collect()}

    def pearson(xs, ys):
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        sxx = sum((x - mx) ** 2 for x in xs)
        syy = sum((y - my) ** 2 for y in ys)
        return None if n < 2 or sxx == 0 or syy == 0 else sxy / (sxx * syy) ** 0.5

    groups = {"all": rows, "high": [r for r in rows if r[0] == 1], "low": [r for r in rows if r[0] == 0]}
    idx = {"a": 3, "b": 4, "c": 5, "d": 6}
    for g, rs in groups.items():
        for x, y in [("a", "b"), ("a", "c"), ("a", "d"), ("b", "d"), ("c", "d")]:
            both = [(r[idx[x]], r[idx[y]]) for r in rs if r[idx[x]] is not None and r[idx[y]] is not None]
            n, r = got[(g, x, y)]
            assert n == len(both)
            want = pearson([p[0] for p in both], [p[1] for p in both])
            assert (r is None) == (want is None), (g, x, y)
            if want is not None:
                assert math.isclose(r, want, rel_tol=1e-9, abs_tol=1e-12), (g, x, y)


def test_correlations_keep_pairs_without_common_values(spark):
    from pyspark.sql import functions as F

    from cohortlens.operators.explore import pairwise_correlations

    flags = {c: F.lit(0) for c in ("bp_high_flag", "blds_high_flag", "liver_risk_flag")}
    df = spark.range(6).select(F.col("id").alias("sbp"), (F.col("id") * 2).alias("dbp"),
                               F.lit(None).cast("int").alias("blds")).withColumns(flags)
    rows = {(r.group_name, r.x, r.y): (r.n, r.r) for r in pairwise_correlations(df, ["sbp", "dbp", "blds"]).collect()}
    assert rows["all", "sbp", "blds"] == rows["low", "dbp", "blds"] == (0, None)
    assert rows["all", "sbp", "dbp"][0] == 6 and abs(rows["all", "sbp", "dbp"][1] - 1) < 1e-12


def test_silhouette_of_one_cluster_is_weak(spark):
    from cohortlens.evaluation import silhouette

    df = spark.createDataFrame([([1.0, 2.0], 0), ([2.0, 2.0], 0)], "z array<double>, cluster int")
    assert [tuple(r) for r in silhouette(df).collect()] == [(None, "weak")]
