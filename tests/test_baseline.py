"""The fused baseline job agrees with each report computed on its own."""

from __future__ import annotations

import math

import pytest

from cohortlens import reports


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_baseline_sections_match_reports(spark, root, folder_name):
    folder = f"{root}/{folder_name}"
    got = {(r.report, r.group_value, r.metric): r.value
           for r in reports.baseline_report(spark, folder).collect()}
    singles = [
        ("missing_value_counts", reports.missing_value_counts, None),
        ("measurement_ranges", reports.measurement_ranges, None),
        ("invalid_value_counts", reports.invalid_value_counts, None),
        ("population_means", reports.population_means, None),
        ("risk_prevalence", reports.risk_prevalence, None),
        ("lifestyle_group_counts", reports.lifestyle_group_counts, "lifestyle_group"),
        ("lifestyle_group_prevalence", reports.lifestyle_group_prevalence, "lifestyle_group"),
        ("lifestyle_group_bmi", reports.lifestyle_group_bmi, "lifestyle_group"),
    ]
    for name, fn, group in singles:
        for row in fn(spark, folder).collect():
            d = row.asDict()
            g = d.pop(group) if group else None
            for metric, value in d.items():
                key = (name, g, metric)
                assert key in got, key
                if value is None:
                    assert got[key] is None, key
                else:
                    assert math.isclose(float(value), got[key], rel_tol=1e-9, abs_tol=1e-9), key
    domains = {k[1]: v for k, v in got.items() if k[0] == "category_domains"}
    for r in reports.category_domains(spark, folder).collect():
        label = f"{r.column_name}={'NULL' if r.value is None else r.value}"
        assert domains[label] == r.records
