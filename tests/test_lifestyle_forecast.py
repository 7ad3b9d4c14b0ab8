"""Running totals with a hot group, and the forecast of the next lifestyle group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens import reports
from cohortlens.evaluation.ranking import ranking_quality
from cohortlens.operators.sequence import running_totals
from cohortlens.plans import lifestyle


def test_running_totals_cross_ranges(spark):
    rng = random.Random(3)
    # One person has most rows, so their history spans several ranges.
    rows = [(7 if i % 3 else rng.randrange(20), i, rng.randrange(5)) for i in range(3000)] + [(None, 1, 1)]
    rng.shuffle(rows)
    got = running_totals(spark.createDataFrame(rows, "who long, at long, x long"), "who", ["at"],
                         {"total": F.col("x"), "n": F.lit(1)}).collect()
    expected, sums = set(), {}
    for who, at, x in sorted(r for r in rows if r[0] is not None):
        total, n = sums.get(who, (0, 0))
        sums[who] = total + x, n + 1
        expected.add((who, at, x, *sums[who]))
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_histories_see_no_later_checkup(spark, odd):
    clean = reports._clean(spark, odd)
    people = {}
    for r in clean.filter("person_id is not null and exam_ts is not null and lifestyle_group != 'UNKNOWN'").collect():
        people.setdefault(r.person_id, []).append(r)
    expected = {}
    for history in people.values():
        history.sort(key=lambda r: (r.exam_ts, r.record_id))
        for i, r in enumerate(history):
            following = history[i + 1] if i + 1 < len(history) else None
            smoked = sum(h.smk_stat_type_cd == 3 for h in history[:i + 1]) / (i + 1)
            expected[r.record_id] = smoked, following and (following.record_id, following.lifestyle_group)
    rows = lifestyle.histories(clean)
    assert {r.record_id: r.smoked for r in rows.collect()} == {i: smoked for i, (smoked, _) in expected.items()}
    pairs = lifestyle.lifestyle_pairs(rows)
    assert {r.record_id: (r.next_record_id, r.next_lifestyle_group) for r in pairs.collect()} == {
        i: following for i, (_, following) in expected.items() if following}


def test_forecast_beats_no_change(spark, sf001):
    found = reports.lifestyle_change_forecast(spark, sf001).checkpoint()
    assert found.filter("predicted_group is null or not change_probability between 0 and 1").isEmpty()
    right, unchanged = found.agg(F.count_if(F.expr("predicted_group = to_group")), F.count_if(F.expr("from_group = to_group"))).first()
    ranking = ranking_quality(found.withColumn("changed", F.expr("int(from_group != to_group)")), "change_probability", "changed").first().ranking
    assert right >= unchanged and ranking >= 0.75
    latest = spark.table("lifestyle_forecasts")
    assert latest.count() == latest.select("person_id").distinct().count() > 0
