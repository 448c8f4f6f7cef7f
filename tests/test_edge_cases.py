"""Hand-worked expectations on a tiny database with ties, NULL scores,
date-boundary enrolments, unused lookups and an employee without a department."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hrlake.model import SCHEMAS
from hrlake.operators import reports as rep
from hrlake.operators import stats
from hrlake.sources.tables import HR

AS_OF = "2024-06-30"
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def hr(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    emps = [
        (1, 1, 2, 3, 10, 9000, "No"),
        (2, 1, 1, 1, 1, 3000, "Yes"),
        (3, 1, 1, 1, 2, 4000, "No"),
        (4, 2, 2, 2, 5, 7000, "No"),
        (5, 2, 1, 1, 4, 3500, "Yes"),
        (6, None, None, 1, 0, 2500, "No"),
    ]
    employees = [
        (i, f"First{i}", f"Last{i}", None, None, None, d, j, lvl, None, None, y, inc, a)
        for i, d, j, lvl, y, inc, a in emps
    ]
    reviews = [
        (1, 1, 3, D("2024-01-10"), None, 4, None),
        (2, 2, 1, D("2024-01-20"), None, 2, None),
        (3, 2, 1, D("2024-03-05"), None, 3, None),
        (4, 2, 1, D("2024-03-05"), None, 5, None),
        (5, 3, 1, D("2024-03-15"), None, None, None),
        (6, 4, 5, D("2024-02-01"), None, 3, None),
        (7, 6, None, D("2024-02-11"), None, 1, None),
    ]
    responses = [
        (1, 1, 1, 4, 3, D("2024-01-05")),
        (2, 1, 1, 3, 4, D("2024-02-05")),
        (3, 2, 1, 1, 2, D("2024-02-05")),
        (4, 3, 1, 4, 4, D("2024-03-01")),
        (5, 4, 1, 4, 1, D("2024-03-01")),
        (6, 5, 1, 2, 2, D("2024-04-01")),
    ]
    training = [
        (1, 1, 1, D("2023-07-01"), None),
        (2, 2, 1, D("2023-06-30"), None),
        (3, 2, 2, D("2022-12-01"), None),
        (4, 5, 2, D("2024-05-01"), None),
    ]
    enrolled = [
        (1, 1, 1, D(AS_OF), "Active"),
        (2, 2, 1, D(AS_OF), "Cancelled"),
        (3, 3, 1, D(AS_OF), "Active"),
    ]
    return HR(
        spark,
        departments=df("departments", [(1, "Eng"), (2, "Ops"), (3, "Legal")]),
        job_roles=df("job_roles", [(1, "Analyst"), (2, "Manager")]),
        surveys=df("surveys", [(1, "Engagement", None, None)]),
        training_programs=df("training_programs", [(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)]),
        benefits=df("benefits", [(1, "Health", None, None), (2, "Gym", None, None)]),
        employees=df("employees", employees),
        performance_reviews=df("performance_reviews", reviews),
        survey_responses=df("survey_responses", responses),
        employee_training=df("employee_training", training),
        employee_benefits=df("employee_benefits", enrolled),
    )


def c(v):
    return Decimal(v) if v is not None else None


def test_latest_review_keeps_ties(hr):
    got = sorted((r.employee_id, r.score if r.score is not None else -1) for r in rep.latest_review(hr).collect())
    assert got == [(1, 4), (2, 3), (2, 5), (3, -1), (4, 3)]


def test_engagement_rank(hr):
    got = [tuple(r) for r in rep.department_engagement_rank(hr).collect()]
    assert got == [("Eng", c("3.00"), 1), ("Ops", c("3.00"), 1)]


def test_engagement_by_tenure(hr):
    got = [tuple(r) for r in rep.engagement_by_tenure(hr).collect()]
    assert got == [
        ("Analyst", "0-1", c("1.00"), 1),
        ("Analyst", "2-4", c("3.00"), 2),
        ("Manager", "5+", c("3.67"), 3),
    ]


def test_below_department_average(hr):
    got = sorted((r.employee_id, r.score) for r in rep.below_department_average(hr).collect())
    assert got == [(2, 2), (2, 3)]


def test_responders_without_review(hr):
    assert [r.employee_id for r in rep.responders_without_review(hr).collect()] == [5]


def test_running_engagement(hr):
    got = [(r.employee_id, r.running_avg_engagement) for r in rep.running_engagement(hr).collect()]
    assert got == [(1, c("4.00")), (1, c("3.50")), (2, c("1.00")), (3, c("4.00")), (4, c("4.00")), (5, c("2.00"))]


def test_training_vs_performance(hr):
    got = [tuple(r) for r in rep.training_vs_performance(hr).collect()]
    assert got == [(2, 2, c("3.33")), (5, 1, None), (1, 1, c("4.00"))]


def test_top_training_programs(hr):
    assert [tuple(r) for r in rep.top_training_programs(hr).collect()] == [("A", 2), ("B", 2), ("C", 0)]


def test_benefit_adoption(hr):
    got = [tuple(r) for r in rep.benefit_adoption(hr).collect()]
    assert got == [("Health", 3, 2, c("66.67")), ("Gym", 0, 0, None)]


def test_attrition_by_department(hr):
    got = [tuple(r) for r in rep.attrition_by_department(hr).collect()]
    assert got == [("Ops", 1, 2, c("50.00")), ("Eng", 1, 3, c("33.33"))]


def test_score_distribution(hr):
    got = [tuple(r) for r in rep.score_distribution(hr).collect()]
    assert got == [("1", 1), ("2", 1), ("3", 2), ("4", 1), ("5", 1), ("ALL", 1), ("ALL", 7)]


def test_score_distribution_empty(spark):
    empty = HR(spark, performance_reviews=spark.createDataFrame([], SCHEMAS["performance_reviews"]))
    assert [tuple(r) for r in rep.score_distribution(empty).collect()] == [("ALL", 0)]


def test_monthly_performance(hr):
    got = [tuple(r) for r in rep.monthly_performance(hr).collect()]
    assert got == [
        (D("2024-01-01"), c("3.00"), 2),
        (D("2024-02-01"), c("2.00"), 2),
        (D("2024-03-01"), c("4.00"), 3),
    ]


def test_reviewer_effectiveness(hr):
    got = [tuple(r) for r in rep.reviewer_effectiveness(hr).collect()]
    assert got == [(3, None, c("4.00")), (1, 4, c("3.33")), (5, None, c("3.00"))]


def test_no_recent_training_cutoff(hr):
    got = sorted(r.employee_id for r in rep.no_recent_training(hr, AS_OF).collect())
    assert got == [2, 3, 4]


def test_department_sentiment(hr):
    got = [tuple(r) for r in rep.department_sentiment(hr).collect()]
    assert got == [("Eng", c("3.00"), c("3.25"), 4), ("Ops", c("3.00"), c("1.50"), 2)]


def test_p_values_standalone(spark):
    from pyspark.sql import functions as F

    split = spark.createDataFrame([(True, 0.0)], "is_high boolean, latest_perf_score double")
    assert stats.welch_t_test(split).first().t is None
    t_p = spark.range(1).select(
        stats._student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")
    ).first().p
    assert t_p == pytest.approx(0.073388, abs=1e-6)
    cells = spark.createDataFrame(
        [(0, 0, 10), (0, 1, 20), (1, 0, 30), (1, 1, 40)], "recent_training int, attrit_flag int, n long"
    )
    r = stats.chi_square_test(cells).first()
    assert (r.chi2, r.p) == pytest.approx((0.446429, 0.504036), abs=1e-6)


def test_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from hrlake.functions import mean2

    r = spark.range(1).select(
        mean2(F.lit(201), F.lit(200)).alias("a"), mean2(F.lit(403), F.lit(201)).alias("b")
    ).first()
    assert (r.a, r.b) == (c("1.01"), c("2.00"))


def test_departments_of_one_name_keep_their_own_average(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    staff = [(i, f"First{i}", f"Last{i}", None, None, None, 1 + i // 3, None, 1, None, None, 1, 1, "No") for i in range(1, 5)]
    scores = [(1, 1, 5), (2, 2, 4), (3, 3, 2), (4, 4, 1), (4, 4, 1)]  # the last review came twice
    two = HR(
        spark,
        departments=df("departments", [(1, "Sales"), (2, "Sales")]),
        employees=df("employees", staff),
        performance_reviews=df("performance_reviews", [(r, e, None, D("2024-01-10"), None, s, None) for r, e, s in scores]),
    )
    assert [(r.employee_id, r.score) for r in rep.below_department_average(two).collect()] == [(2, 4), (4, 1)]
