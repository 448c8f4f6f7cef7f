"""Staff refresh, constraints and attrition risk on small tables worked out by hand.

All names and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hrlake import jobs
from hrlake.model import MEASURES, RAW_COLUMNS, RAW_SCHEMA, SCHEMAS, TABLES
from hrlake.operators import trends
from hrlake.operators.risk import PENALTY, attrition_risk
from hrlake.plans.constraints import enforce_constraints
from hrlake.plans.staff_refresh import refresh_staff_from_csv
from hrlake.sources.csv_export import write_csv
from hrlake.sources.tables import HR

DAY = dt.date(2026, 5, 1)


def person(i, department=1, job=1, first="Ann", **more):
    row = {"employee_id": i, "first_name": first, "last_name": "Lee", "department_id": department, "job_id": job}
    return tuple((row | more).get(c) for c in SCHEMAS["employees"].names)


def tables(spark, **rows) -> HR:
    return HR(spark, **{t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES})


def test_constraints(spark, tmp_path):
    hr = tables(
        spark,
        departments=[(2, "Ops"), (1, "Ops"), (3, "Lab"), (3, "Lab"), (4, None)],
        job_roles=[(1, "Analyst")],
        # 11: its department was rejected; 12: no first name; 13: no department at all.
        employees=[person(10), person(11, department=2), person(12, first=None), person(13, None, None)],
        performance_reviews=[
            (1, 10, 13, DAY, None, 3, None),
            (1, 10, 13, DAY, None, 3, None),
            (2, 10, 11, DAY, None, 3, None),
            (3, 12, None, DAY, None, 3, None),
            (4, None, None, DAY, "x" * 21, 3, None),
            (5, None, None, DAY, None, None, None),
        ],
    )
    got = {r["table"]: tuple(r)[1:] for r in enforce_constraints(hr, str(tmp_path)).collect()}
    assert set(got) == set(TABLES)
    assert got["departments"] == (2, 1, 2)
    assert got["employees"] == (2, 0, 2)
    assert got["performance_reviews"] == (2, 1, 3)
    assert got["benefits"] == (0, 0, 0)
    stored = HR.at(spark, str(tmp_path))
    assert {r.department_id for r in stored.departments.collect()} == {1, 3}
    assert {r.employee_id for r in stored.employees.collect()} == {10, 13}
    assert {r.review_id for r in stored.performance_reviews.collect()} == {1, 5}
    reasons = spark.read.parquet(f"{tmp_path}/performance_reviews_rejected.parquet").collect()
    assert {r.review_id: r.reason for r in reasons} == {
        2: "reviewer_id: foreign_key", 3: "employee_id: foreign_key", 4: "review_period: length",
    }
    assert all(r.violations == 0 for r in spark.read.parquet(f"{tmp_path}/audit.parquet").collect())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_constrained_tables_pass_the_audit(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = enforce_constraints(HR.at(spark, root), str(tmp_path)).collect()
    given = {r.t: r["count"] for r in jobs.table_row_counts(spark, root).collect()}
    assert {r["table"]: r.stored + r.repeated + r.rejected for r in got} == given
    assert all(r.violations == 0 for r in spark.read.parquet(f"{tmp_path}/audit.parquet").collect())


def extract_row(number, **more):
    row = {"EmployeeNumber": number} | more
    return tuple(row.get(c) for c in RAW_COLUMNS)


def test_refresh(spark, tmp_path):
    hr = tables(
        spark,
        departments=[(7, "Ops"), (5, "Ops")],
        employees=[
            person(1, department=5, job=None, gender="F", monthly_income=10),
            person(2, department=5, job=None, gender="F"),
            person(3),
        ],
    )
    extract = spark.createDataFrame(
        [
            extract_row(1, Department="Ops", Gender="F", MonthlyIncome=20),
            extract_row(2, Department="Ops"),
            extract_row(4, Department=' a "b"\r\n', JobRole="", Gender=" "),
            extract_row(None, Department="Lab"),
        ],
        RAW_SCHEMA,
    )
    write_csv(extract, f"{tmp_path}/extract")
    out = {r.employee_id: r for r in refresh_staff_from_csv(hr, f"{tmp_path}/extract", f"{tmp_path}/new").collect()}
    assert {i: r.change for i, r in out.items()} == {1: "updated", 2: "unchanged", 3: "unchanged", 4: "added"}
    assert (out[1].first_name, out[1].monthly_income, out[1].department_id) == ("Ann", 20, 5)
    assert (out[2].gender, out[4].gender, out[4].first_name) == ("F", " ", "First4")
    new = HR.at(spark, f"{tmp_path}/new")
    assert {tuple(r) for r in new.departments.collect()} == {(7, "Ops"), (5, "Ops"), (8, ' a "b"\r\n'), (9, "Lab")}
    assert [tuple(r) for r in new.job_roles.collect()] == [(1, "")]
    assert (out[4].department_id, out[4].job_id) == (8, 1)
    assert spark.read.parquet(f"{tmp_path}/new/extract_quarantine.parquet").count() == 1
    again = refresh_staff_from_csv(new, f"{tmp_path}/extract", f"{tmp_path}/again")
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_risk_is_the_minimum(spark, sf0001):
    features = jobs.employee_features(spark, sf0001).toPandas()
    x = features[list(MEASURES)].astype(float)
    x = ((x.fillna(x.mean()) - x.mean()) / x.fillna(x.mean()).std()).to_numpy()
    x = np.column_stack([x, np.ones(len(x))])
    y = (features.attrition == "Yes").to_numpy(float)
    penalty = np.diag([2 * PENALTY] * len(MEASURES) + [0.0])
    w = np.zeros(len(MEASURES) + 1)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    want = dict(zip(features.employee_id[y == 0], (1 / (1 + np.exp(-x @ w)))[y == 0]))
    got = {r.employee_id: r.risk for r in jobs.attrition_risk(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i], rel=1e-4) for i in want)


def test_risk_without_leavers_or_staff(spark):
    schema = "employee_id long, attrition string, " + ", ".join(f"{m} int" for m in MEASURES)
    rows = [(1, "No", *range(6)), (2, None, *range(6))]
    assert [r.risk for r in attrition_risk(spark.createDataFrame(rows, schema)).collect()] == [None, None]
    assert attrition_risk(spark.createDataFrame([], schema)).count() == 0
    same = attrition_risk(spark.createDataFrame([*rows, (3, "Yes", *range(6))], schema)).collect()
    assert [r.risk for r in same] == [pytest.approx(1 / 3)] * 2


def test_training_impact(spark):
    def day(n):
        return DAY + dt.timedelta(n)

    hr = tables(
        spark,
        training_programs=[(1, "A", None, None), (2, "A", None, None)],
        employee_training=[(1, 1, 1, day(0), "Completed"), (1, 1, 1, day(0), "Completed"), (2, 1, 2, day(9), "completed")],
        performance_reviews=[
            (1, 1, None, day(-2), None, 5, None),
            (2, 1, None, day(-1), None, 1, None),
            (3, 1, None, day(-1), None, 4, None),
            (4, 1, None, day(0), None, 1, None),
            (5, 1, None, day(3), None, 2, None),
            (6, 1, None, day(3), None, 5, None),
            (7, 1, None, day(1), None, None, None),
        ],
    )
    got = [tuple(map(str, r)) for r in trends.training_impact(hr).collect()]
    assert got == [("A", "True", "1", "4.00", "2.00", "-2.00")]
