"""Vector search, whitening and the filter audit, against plain versions of what they do."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import filter_audit, inner_products, whitening
from cohortlens.llm import vectors as sums

# Columns beside key and vector carry names that the operators also use.
VECTORS = "vec_id long, embedding array<float>, id int, score string, x int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: one that repeats often, ties, missing and non-finite
    numbers, missing and short vectors, and a row without a key."""
    rng = np.random.default_rng(5)
    rows = [(rng.standard_normal(6) * (3, 2, 1, 1, 1, 0.5)).tolist() for _ in range(300)]
    rows += [rows[0]] * 90 + [[-v for v in rows[1]]] * 3 + [[1.0, 2.0], None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    rows += [[float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(int(i), r, 1, "a", 2) for i, r in zip(rng.permutation(len(rows)), rows)]
    return spark.createDataFrame([*rows, rows[7], (None, [1.0] * 6, 1, "a", 2)], VECTORS)


def _whole(df, scale):
    rows = {}
    for r in df.collect():
        if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding):
            rows.setdefault(r.vec_id, []).append([math.floor(scale * v) for v in r.embedding] + [0] * (6 - len(r.embedding)))
    return rows


@pytest.mark.parametrize("rows, queries", [(1 << 18, 1 << 17), (64, 8)])
def test_largest_inner_products(spark, vectors, monkeypatch, rows, queries):
    monkeypatch.setattr(inner_products, "STRIPE_ROWS", rows)
    monkeypatch.setattr(inner_products, "GROUP_QUERIES", queries)
    known = {i: np.array(v[0]) for i, v in _whole(vectors, 64).items() if i is not None}
    expected = set()
    for q in (i for i in known if i % 3 == 0):
        best = sorted((-int(known[q] @ known[i]), i) for i in known if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = inner_products.top_products(vectors, F.col("vec_id") % 3 == 0, 7).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_few_or_no_rows_to_search(spark, vectors):
    assert inner_products.top_products(vectors.limit(0), F.lit(True), 3).count() == 0
    assert inner_products.top_products(vectors, F.lit(False), 3).count() == 0
    three = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    got = inner_products.top_products(three, F.col("vec_id") == 1, 5, scale=1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 2), (1, 2, 3, 2)]


def test_very_long_vectors_are_exact(spark):
    """Products beyond the exact range of doubles."""
    rows = [(i, [float(2**24 + i), float(-i)]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = inner_products.top_products(df, F.col("vec_id") == 0, 2, scale=1).collect()
    assert [(r.vec_id, r.score) for r in got] == [(39, 2**24 * (2**24 + 39)), (38, 2**24 * (2**24 + 38))]


@pytest.mark.parametrize("few", [64, 1])
def test_whitened_vectors(spark, vectors, monkeypatch, few):
    monkeypatch.setattr(sums, "FEW", few)
    fitted = whitening.fit_components(vectors, 3)
    x = _whole(vectors, 256)
    fit = np.array(sorted({tuple(v) for vs in x.values() for v in vs}), dtype=float)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert fitted.n == len(fit) and np.allclose(fitted.variances, values[:2:-1], rtol=1e-12)
    assert fitted.identity_error < 1e-12 and np.isclose(fitted.total_variance, values.sum())
    got = whitening.whiten(vectors, fitted).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, vs in x.items() for _ in vs)
    signs = np.sign((fitted.directions * directions[:, :2:-1]).sum(0))
    for r in got:
        far = [len(fit) * int(v) - int(s) for v, s in zip(x[r.vec_id][0], fit.sum(0))]
        white = (np.array(x[r.vec_id][0]) - fit.mean(0)) @ directions[:, :2:-1] / np.sqrt(values[:2:-1])
        assert r.deviation == sum(v * v for v in far) and np.allclose(r.whitened * signs, white, atol=1e-10)


def test_filtered_iteration_finds_close_components(spark):
    """More dimensions than the iteration carries columns, so the polynomial has to work."""
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((2000, 80)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fitted = whitening.fit_components(df, 4)
    x = np.floor(256 * np.array([v for _, v in rows]))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.variances, values[:-5:-1], rtol=1e-13)
    assert np.allclose(np.abs((fitted.directions * directions[:, :-5:-1]).sum(0)), 1, atol=1e-14)


def test_vectors_without_variance(spark, vectors):
    for df in (vectors.limit(0), spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")):
        fitted = whitening.fit_components(df, 4)
        assert fitted.directions.shape[1] == 0 and fitted.identity_error == 0
        assert [r.whitened for r in whitening.whiten(df, fitted).collect()] == [[]] * df.count()
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert len(whitening.fit_components(flat, 3).variances) == 1


DOCUMENTS = "doc_id long, text string, source string, part int, mask string"
NAMES = "ABCDE"


def _expected(rows, good, toxic):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", 1e9), doc_id)
    fails = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        marks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 any(c in text for c in "#$%&*|"), first[text] < doc_id)
        fails.append((source or "", doc_id, {n for n, failed in zip(NAMES, marks) if failed}))
    out = {}
    for part in {f[0] for f in fails}:
        mine, shapley = [f for f in fails if f[0] == part], dict.fromkeys(NAMES, 0)
        for order in itertools.permutations(NAMES):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[2]]
                left = [f for f in left if name not in f[2]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f[2] for f in mine) - len(removed),
                    sum(f[2] == {name} for f in mine), sum(f[1] in good for f in removed), sum(f[1] in toxic for f in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_filter_audit_takes_back_first_documents(spark, tmp_path):
    """Files hold falling ids, so each batch brings smaller ids for texts already
    seen.  The stream stops after three files and goes on with the rest."""
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", long, long + " #", "a b " * 40, "CAPITALS " * 3, long.upper(), "é x\x0b" * 60, long]
    rows = [(i, texts[i * 7 % len(texts)], ["a", "b", None, ""][i % 4], 1, "m") for i in range(60)]
    labels = [(i, int(i % 5 == 0), int(i % 6 == 0)) for i in range(0, 60, 2)] + [(0, None, 1), (None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i in range(0, 60, 10)}, {i for i in range(0, 60, 6)}
    filters, landed, store = filter_audit.text_filters(), tmp_path / "landed", str(tmp_path / "store")

    def land(some):
        for at in some:
            spark.createDataFrame(rows[at:at + 10], DOCUMENTS).coalesce(1).write.mode("append").parquet(str(landed))
        stream = spark.readStream.schema(DOCUMENTS).option("maxFilesPerTrigger", 1).parquet(str(landed))
        filter_audit.count_stream(stream, labels, filters, store)
        return {tuple(r)[:3]: list(r)[3:] for r in filter_audit.interactions(spark, store, filters).collect()}

    assert land([50, 40, 30]) == _expected(rows[30:], good, toxic)
    assert land([20, 10, 0]) == _expected(rows, good, toxic)
    firsts = spark.read.parquet(store + "/firsts")
    assert firsts.filter("before is not null").count() > 0
    assert land([]) == _expected(rows, good, toxic)


def test_filter_audit_without_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "none"))
    stream = spark.readStream.schema(DOCUMENTS).parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    filter_audit.count_stream(stream, labels, filter_audit.text_filters(), str(tmp_path / "store"))
    assert filter_audit.interactions(spark, str(tmp_path / "store"), filter_audit.text_filters()).count() == 0
