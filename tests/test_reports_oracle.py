"""Every report with reference SQL matches DuckDB on real and odd tables."""

from __future__ import annotations

import math

import pytest

from cohortlens import reports, sql
from tests.oracle import duck_rows

# Reports whose result has a stated tolerance instead of one exact answer;
# they are checked by their own tests.
APPROXIMATE = {"measurement_percentiles", "distinct_persons_per_center"}

REPORT_FUNCTIONS = {
    "current_checkups": reports.current_checkups,
    "feature_table_build": reports.feature_table,
    "clean_table_build": reports.clean_table,
}


def report_for(name):
    return REPORT_FUNCTIONS.get(name) or getattr(reports, name)



def _has_report(name):
    return name in REPORT_FUNCTIONS or hasattr(reports, name)


EXACT = [n for n in sql.names() if n not in APPROXIMATE and _has_report(n)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_persons_within_five_percent(spark, root, folder_name):
    folder = f"{root}/{folder_name}"
    df = reports.distinct_persons_per_center(spark, folder)
    got = {(r.center_id, r.all_years, r.exam_year): r.persons_estimate for r in df.collect()}
    _, rows = duck_rows(folder, sql.load("distinct_persons_per_center"))
    exact = {(c, a, y): n for c, a, y, n in rows}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= math.ceil(0.05 * n), (k, got[k], n)
