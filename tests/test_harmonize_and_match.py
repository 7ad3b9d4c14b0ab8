"""Harmonised records and matched controls, against plain versions."""

from __future__ import annotations

import random

import pytest

from cohortlens import reports
from cohortlens.operators.harmonize import exact_medians, harmonize
from cohortlens.operators.matching import nearest_controls
from cohortlens.plans import smoking
from cohortlens.schema import RAW_NAMES


def test_medians_of_counted_values(spark):
    rng = random.Random(5)
    values = {k: [rng.randrange(9) / 4 for _ in range(n)] for k, n in (("a", 1), ("b", 2), ("c", 400), ("d", 401))}
    rows = [(k, v, vs.count(v)) for k, vs in values.items() for v in set(vs)]
    got = exact_medians(spark.createDataFrame(rows, "k string, value double, n long"), ["k"]).collect()
    assert {r.k: r.median for r in got} == {k: sorted(vs)[(len(vs) + 1) // 2 - 1] for k, vs in values.items()}


def test_harmonising_again_changes_nothing(spark, odd):
    once = harmonize(reports._clean(spark, odd)).checkpoint()
    again = harmonize(once)
    assert again.filter("size(changed_columns) > 0").isEmpty()
    assert sorted(map(str, again.select("record_id", *RAW_NAMES).collect())) == \
        sorted(map(str, once.select("record_id", *RAW_NAMES).collect()))
    assert harmonize(once.limit(0)).isEmpty()


@pytest.mark.parametrize("people, times", [(40, 1000), (3, 30), (2, 4), (1, 9)])
def test_nearest_control_of_another_person(spark, people, times):
    # Few people and times make long runs of one person and many ties.
    rng = random.Random(people)
    rows = [(i, 0 if rng.random() < 0.3 else rng.randrange(people), rng.randrange(times), rng.choice("aaaab"), rng.random() < 0.4)
            for i in rng.sample(range(10_000), 600)]
    table = spark.createDataFrame(rows, "record_id long, person_id long, time long, kind string, case boolean")
    got = nearest_controls(table.filter("case"), table.filter("not case"), ["kind"]).collect()
    expected = {}
    for i, person, time, kind, case in rows:
        if case:
            fit = [(abs(time - t), j) for j, p, t, k, c in rows if not c and k == kind and p != person]
            expected[i] = min(fit)[1] if fit else None
    assert len(got) == len(expected) and {r.record_id: r.control_record_id for r in got} == expected


def test_shares_at_risk(spark):
    pairs = spark.createDataFrame([(1, 9, 1, 0), (2, 9, 1, 0), (3, 8, 0, 1), (4, 8, 1, 1), (5, None, 1, None)],
                                  "record_id long, control_record_id long, risk int, control_risk int")
    assert tuple(smoking.risk_shares(pairs).first()) == (5, 4, 75.0, 50.0)
    assert tuple(smoking.risk_shares(pairs.limit(0)).first()) == (0, 0, None, None)


def test_matching_stores_each_value_once(spark, monkeypatch):
    from cohortlens.operators.matching import nearest_controls

    stored, frame = [], type(spark.range(1))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: stored.append(set(self.columns)) or keep(self, *a, **k))
    rows = spark.createDataFrame([(1, 1, 5, "a"), (2, 2, 6, "a")], "record_id long, person_id long, time long, kind string")
    found = nearest_controls(rows.filter("record_id = 1"), rows.filter("record_id = 2"), ["kind"])
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert stored == [{"record_id", "person_id", "time", "kind", "case", "range"}] * 2
