"""Training suggestions, pay equity, reporting lines, the anonymous dataset and the check of the risk model."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hrlake import jobs
from hrlake.operators import anonymous, colleagues, reporting_lines, risk
from hrlake.sources.tables import HR

from conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("recommend_training", colleagues.RECOMMEND_TRAINING_SQL),
        ("reporting_line_attrition", reporting_lines.REPORTING_LINE_ATTRITION_SQL),
        ("publish_anonymous_dataset", anonymous.ANONYMOUS_DATASET_SQL),
    ],
)
def test_jobs_match_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    want = duck(root).execute(sql).fetchall()
    assert want
    assert_same_rows(getattr(jobs, name)(spark, root).collect(), want)


def test_reporting_lines_of_any_length(spark):
    # Each employee reviews the next; the last one also reviews itself and its boss, which counts for nothing.
    n = 12
    staff = [(i, n - i, "Yes" if i % 2 else None) for i in range(n)]
    reviews = [(i, i, i - 1, "2026-01-01") for i in range(1, n)] + [(90, n - 1, n - 1, "2026-02-01"), (91, n - 2, n - 1, "2026-02-01")]
    hr = HR(
        spark,
        employees=spark.createDataFrame(staff, "employee_id long, job_level int, attrition string"),
        performance_reviews=spark.createDataFrame(reviews, "review_id long, employee_id long, reviewer_id long, review_date string"),
    )
    got = {r.employee_id: tuple(r)[1:5] for r in reporting_lines.reporting_line_attrition(hr).collect()}
    assert got == {i: (1, n - 1 - i, n - 1 - i, sum(j % 2 for j in range(i + 1, n))) for i in range(n - 1)}


def test_pay_equity_equals_a_full_regression(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        job, level, years = rng.choice([1, 2, None]), rng.choice([1, 2, 3]), rng.randrange(20)
        gender = rng.choice(["Female", "MALE"])
        pay = 2000 * level * 1.03**years * (0.9 if gender == "Female" else 1) * rng.uniform(0.8, 1.2)
        rows.append((i, gender, 1 + i % 2, job, level, years, int(pay)))
    # Without anyone to compare, with tenure telling gender apart, and rows that don't count.
    rows += [(500, "Female", 3, 1, 1, 4, 100), (501, "male", 4, 1, 1, 1, 100), (502, "female", 4, 1, 1, 2, 300)]
    rows += [(503, "male ", 3, 1, 1, 4, 100), (504, "male", 3, 1, 1, 4, 0), (505, "male", 3, 1, 1, None, 9), (506, None, 3, 1, 1, 1, 9)]
    hr = HR(
        spark,
        employees=spark.createDataFrame(
            rows, "employee_id long, gender string, department_id long, job_id long, job_level int, years_at_company int, monthly_income int"
        ),
        departments=spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C")], "department_id long, department_name string"),
    )
    got = {r.department_name: r for r in colleagues.pay_equity(hr).collect()}
    own = rows[:400]
    cells = sorted({(r[3] or 0, r[4]) for r in own})
    x = np.array([[r[1] == "Female", r[5], *[(r[3] or 0, r[4]) == c for c in cells]] for r in own], float)
    fit = np.linalg.lstsq(x, np.log([r[6] for r in own]), rcond=None)[0]
    assert got["A"].adjusted_ratio == pytest.approx(np.exp(fit[0]), rel=1e-9)
    women, men = ([r[6] for r in own if (r[1] == "Female") == w] for w in (True, False))
    assert (got["A"].women, got["A"].men) == (len(women), len(men))
    assert got["A"].pay_ratio == pytest.approx(np.mean(women) / np.mean(men))
    assert tuple(got["B"]) == ("B", 1, 0, None, None)
    assert tuple(got["C"]) == ("C", 1, 1, 3.0, None)


def test_model_check_counts_all_pairs(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["Yes", "No", None]), rng.randrange(6), None) for i in range(300)]
    rows = [(i, a, m + 2 * (a == "Yes"), z) for i, a, m, z in rows if i % 5 != 3 or a != "Yes"]
    features = spark.createDataFrame(rows, "employee_id long, attrition string, m int, z int").checkpoint()
    got = {r.fold: r for r in risk.check_attrition_model(features, ("m", "z")).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4] and got[3].leavers == 0 and got[3].auc is None and got[3].expected_leavers > 0
    for k in (0, 1, 2, 4):  # with one measure that leavers have more of, risk rises with it
        left = [m for i, a, m, _ in rows if i % 5 == k and a == "Yes"]
        stayed = [m for i, a, m, _ in rows if i % 5 == k and a != "Yes"]
        pairs = [(a > b) + (a == b) / 2 for a in left for b in stayed]
        assert got[k].auc == pytest.approx(sum(pairs) / len(pairs)) and got[k].employees == len(left) + len(stayed)
    stayers = risk.check_attrition_model(features.where(F.coalesce("attrition", F.lit("")) != "Yes"), ("m", "z")).collect()
    assert {(r.leavers, r.expected_leavers, r.auc) for r in stayers} == {(0, None, None)}


def test_published_combinations_are_shared(spark, sf001):
    for k in (5, 40):
        published = jobs.publish_anonymous_dataset(spark, sf001, k)
        assert published.groupBy(*anonymous.TRAITS).count().agg(F.min("count")).first()[0] >= k
