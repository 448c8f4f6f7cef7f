"""Approximate quartiles stay within the allowed rank error: each value is a
real value whose 1-based rank among the sorted values lies within 0.01 n of
p n; count, mean, std, min and max match the exact statistics."""

from __future__ import annotations

import math

import pytest

from hrlake import jobs
from hrlake.model import MEASURES
from hrlake.operators import stats

P = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def _rank_ok(values: list, q, p: float) -> bool:
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_approx_describe(spark, sf001):
    features = jobs.employee_features(spark, sf001).toPandas()
    approx = {r.statistic: r for r in jobs.approx_describe_measures(spark, sf001).collect()}
    exact = {r.statistic: r for r in stats.describe_measures(jobs.employee_features(spark, sf001)).collect()}
    for m in MEASURES:
        values = [v for v in features[m].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v))]
        for stat in ("count", "mean", "std", "min", "max"):
            assert getattr(approx[stat], m) == pytest.approx(getattr(exact[stat], m), rel=1e-9)
        for stat, p in P.items():
            assert _rank_ok(values, getattr(approx[stat], m), p), (m, stat)


def test_approx_income_quartiles(spark, sf001):
    from hrlake.sources.tables import read_table

    emp = read_table(spark, sf001, "employees").toPandas()
    depts = read_table(spark, sf001, "departments").toPandas()
    staff = emp.merge(depts, on="department_id")
    for r in jobs.approx_income_quartiles_by_department(spark, sf001).collect():
        values = staff.loc[staff.department_name == r.department_name, "monthly_income"].dropna().tolist()
        assert r.n == len(values)
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, getattr(r, col), p), (r.department_name, col)
