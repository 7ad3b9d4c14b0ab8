"""The forecast for the next check-up, its ranking measure, and the risk register."""

from __future__ import annotations

import pytest
from cohortlens import reports
from cohortlens.evaluation.ranking import ranking_quality
from cohortlens.plans import forecast


@pytest.fixture(scope="module")
def clean(spark, tiny):
    return reports._clean(spark, tiny)


@pytest.mark.parametrize("scores", [[0.1, 0.5, 0.5, 0.9, 0.5, 0.3, None], [0.5] * 7, []])
def test_ranking_counts_ties_half(spark, scores):
    rows = [(s, i % 2) for i, s in enumerate(scores * 5)]
    got = ranking_quality(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    pairs = [(p, n) for p, y in rows if y and p is not None for n, z in rows if not z and n is not None]
    assert got.positives * got.negatives == len(pairs)
    expected = sum((p > n) + (p == n) / 2 for p, n in pairs) / len(pairs) if pairs else None
    assert got.ranking == (pytest.approx(expected) if pairs else None)
