"""Properties of generated rows and of the scalable building blocks, checked
against brute-force versions on small inputs that include odd rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hrlake.model import SCHEMAS
from hrlake.operators import build
from hrlake.operators.numbering import dense_number
from hrlake.operators.scan import running_totals
from hrlake.sources.extract import load_hr_extract
from hrlake.sources.tables import read_extract, read_table

AS_OF = "2026-12-31"


def test_dense_number_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    got = dense_number(df, ["a", "b"], "n", start=10, ranges=5)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")) + 9)
    assert sorted(map(tuple, got.select("a", "b", "n").collect())) == sorted(
        map(tuple, want.collect())
    )


def test_running_totals_split_hot_key(spark):
    # One key holds most rows, so it spans many chunks; NULL values are skipped.
    rows = [(1, i, None if i % 11 == 0 else i % 5) for i in range(3000)]
    rows += [(k, i, i % 3) for k in range(2, 40) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = running_totals(df, "k", ["o"], {"v": "v"}, chunks=7)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "k", "o", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.count("v").over(w).alias("n")
    )
    assert sorted(map(tuple, got.select("k", "o", "v_sum", "v_n").collect())) == sorted(
        map(tuple, want.collect())
    )


@pytest.fixture(scope="module")
def staff(spark):
    # Made-up staff: departments of several sizes, NULL levels, a lone member,
    # and people without a department.
    rows = []
    eid = 1
    for dept, size in [(1, 40), (2, 7), (3, 1), (4, 2), (None, 3)]:
        for j in range(size):
            level = None if j % 9 == 4 else 1 + (eid * 7) % 5
            rows.append((eid, dept, level))
            eid += 1
    return spark.createDataFrame(rows, "employee_id long, department_id long, job_level int")


@pytest.mark.parametrize("allow_self", [True, False])
def test_reviewer_rules(staff, allow_self):
    people = {r.employee_id: r for r in staff.collect()}
    got = {r.employee_id: r.reviewer_id for r in build.assign_reviewers(staff, allow_self, 7).collect()}
    assert set(got) == set(people)
    for e, rid in got.items():
        me = people[e]
        colleagues = [p for p in people.values() if me.department_id is not None and p.department_id == me.department_id]
        seniors = [p for p in colleagues if me.job_level is not None and p.job_level is not None and p.job_level > me.job_level]
        pool = seniors or [p for p in colleagues if allow_self or p.employee_id != e]
        if not pool:
            assert rid is None
        else:
            assert rid in {p.employee_id for p in pool}


def test_reviewer_spread(staff):
    junior = staff.where("department_id = 1 AND job_level = 1").first().employee_id
    picks = Counter(
        r.reviewer_id
        for seed in range(12)
        for r in build.assign_reviewers(staff, True, seed).where(F.col("employee_id") == junior).collect()
    )
    assert len(picks) >= 4


@pytest.fixture(scope="module")
def sf001_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_extract(spark, root)
    valid, quarantine = load_hr_extract(raw)
    return {
        "raw": raw,
        "valid": valid,
        "quarantine": quarantine,
        "employees": read_table(spark, root, "employees"),
        "programs": read_table(spark, root, "training_programs"),
        "benefits": read_table(spark, root, "benefits"),
        "reviews": read_table(spark, root, "performance_reviews"),
    }


def test_extract_split_is_complete(sf001_tables):
    raw, valid, quarantine = sf001_tables["raw"], sf001_tables["valid"], sf001_tables["quarantine"]
    distinct = raw.distinct().count()
    assert valid.count() + quarantine.drop("reason").distinct().count() == distinct
    assert valid.select("EmployeeNumber").distinct().count() == valid.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "conflicting_key"}


def test_expand_training(sf001_tables):
    v, e = sf001_tables["valid"], sf001_tables["employees"]
    out = build.expand_training(v, e, sf001_tables["programs"], AS_OF, 42)
    known = v.join(e.select(F.col("employee_id").alias("EmployeeNumber")), "EmployeeNumber", "left_semi")
    expected = known.select(
        F.sum(F.greatest(F.coalesce("TrainingTimesLastYear", F.lit(0)), F.lit(0)))
    ).first()[0]
    rows = out.collect()
    assert len(rows) == expected >= 3000
    assert sorted(r.record_id for r in rows) == list(range(1, len(rows) + 1))
    lo, hi = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    assert all(lo <= r.enrollment_date <= hi for r in rows)
    statuses = Counter(r.completion_status for r in rows)
    assert set(statuses) == set(build.TRAINING_STATUSES)
    assert all(abs(n / len(rows) - 1 / 3) <= 0.03 for n in statuses.values())
    programs = Counter(r.training_id for r in rows)
    m = sf001_tables["programs"].count()
    assert len(programs) == m and all(abs(n / len(rows) - 1 / m) <= 0.03 for n in programs.values())


def test_expand_benefits(sf001_tables):
    e = sf001_tables["employees"]
    rows = build.expand_benefits(e, sf001_tables["benefits"], AS_OF, 42).collect()
    per = Counter(r.employee_id for r in rows)
    assert set(per) == {r.employee_id for r in e.collect()}
    sizes = Counter(per.values())
    assert set(sizes) == {1, 2, 3} and all(abs(n / len(per) - 1 / 3) <= 0.03 for n in sizes.values())
    active = sum(r.status == "Active" for r in rows) / len(rows)
    assert 0.83 <= active <= 0.87
    assert all(dt.date(2023, 1, 2) <= r.enrollment_date <= dt.date(2026, 12, 31) for r in rows)


def test_survey_responses(sf001_tables, spark):
    surveys = spark.createDataFrame([], SCHEMAS["surveys"])
    opened = build.open_survey(surveys, AS_OF)
    assert [tuple(r) for r in opened.collect()] == [(1, "Engagement", 4, 2026)]
    assert build.open_survey(opened, AS_OF).count() == 1
    resp = build.build_survey_responses(sf001_tables["valid"], sf001_tables["employees"], opened, AS_OF, 42).collect()
    assert len({r.employee_id for r in resp}) == len(resp)
    assert all(dt.date(2026, 7, 5) <= r.response_date <= dt.date(2026, 12, 31) for r in resp)
    none = build.build_survey_responses(sf001_tables["valid"], sf001_tables["employees"], surveys, AS_OF, 42)
    assert none.count() == 0


def test_sample_months(sf001_tables):
    e = sf001_tables["employees"]
    rows = build.sample_review_months(e, AS_OF, 18, 42).collect()
    grid = {r.month_start for r in build.month_grid(e.limit(1), AS_OF).collect()}
    assert len(grid) == 19
    per = defaultdict(list)
    for r in rows:
        per[r.employee_id].append(r.month_start)
    assert all(2 <= len(m) <= 4 and len(set(m)) == len(m) and set(m) <= grid for m in per.values())
    ks = Counter(len(m) for m in per.values())
    assert all(abs(n / len(per) - 1 / 3) <= 0.04 for n in ks.values())
    by_month = Counter(m for ms in per.values() for m in ms)
    assert all(abs(n / len(per) - 3 / 19) <= 0.03 for n in by_month.values())


def test_review_history_is_idempotent(sf001_tables, spark, tmp_path):
    e, reviews = sf001_tables["employees"], sf001_tables["reviews"]
    added = build.append_review_history(e, reviews, AS_OF, 42)
    path = str(tmp_path / "added")
    added.write.parquet(path)
    added = spark.read.parquet(path)
    rows = added.collect()
    top = reviews.agg(F.max("review_id")).first()[0]
    assert sorted(r.review_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    assert all(1 <= r.score <= 5 and 1 <= r.review_date.day <= 28 for r in rows)
    assert all(r.reviewer_id != r.employee_id for r in rows)
    have = {(r.employee_id, r.review_date.replace(day=1)) for r in reviews.collect()}
    assert not any((r.employee_id, r.review_date.replace(day=1)) in have for r in rows)
    again = build.append_review_history(e, reviews.unionByName(added), AS_OF, 42)
    assert again.count() == 0


def test_assign_names(spark):
    # Made-up employees: placeholders in several spellings, odd genders, a real name.
    rows = [
        (1, "First1", "Last1", "female"),
        (2, "Ana", "Last2", " Female"),
        (3, "first3", "Smith", "MALE"),
        (4, "Jo", "Doe", "Male"),
        (31, "First31", "Last31", None),
        (0, "First0", "Last0", "Non-binary"),
    ]
    emp = spark.createDataFrame(
        [(i, f, l, None, g, None, None, None, None, None, None, None, None, None) for i, f, l, g in rows],
        SCHEMAS["employees"],
    )
    got = {r.employee_id: r for r in build.assign_names(emp).collect()}
    pools = build.DEFAULT_POOLS
    assert (got[1].first_name, got[1].last_name) == (pools["female"][0], pools["surnames"][0])
    assert got[2].first_name == pools["other"][1]
    assert got[3].first_name == pools["male"][2]
    assert (got[4].first_name, got[4].email) == ("Jo", None)
    assert got[31].first_name == pools["other"][30 % 20] and got[31].last_name == pools["surnames"][30]
    assert got[0].first_name == pools["other"][19] and got[0].last_name == pools["surnames"][39]
    assert got[1].email == "emma.smith1@example.com"


def test_as_written_draws(sf001_tables):
    v, e = sf001_tables["valid"], sf001_tables["employees"]
    once = build.expand_training(v, e, sf001_tables["programs"], AS_OF, 42, as_written=True)
    assert once.select("training_id").distinct().count() == 1
    once = build.expand_benefits(e, sf001_tables["benefits"], AS_OF, 42, as_written=True)
    assert once.select("benefit_id").distinct().count() == 1
    rows = build.sample_review_months(e, AS_OF, 18, 42, as_written=True).collect()
    per = Counter(r.employee_id for r in rows)
    share = Counter(per.values())
    assert set(share) == {2, 3, 4}
    for k, p in ((2, 2 / 9), (3, 5 / 9), (4, 2 / 9)):
        assert abs(share[k] / len(per) - p) <= 0.04


def test_extract_csv_reader(spark, tmp_path):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from hrlake.model import RAW_COLUMNS
    from hrlake.sources.extract import read_extract_csv

    # Made-up extract rows for the test: two valid rows and an empty field.
    header = ",".join(RAW_COLUMNS)
    row = ["41", "Yes", "Travel_Rarely", "1102", "Sales", "1", "2", "Life Sciences", "1", "1", "2",
           "Female", "94", "3", "2", "Sales Executive", "4", "Single", "5993", "19479", "8", "Y",
           "Yes", "11", "3", "1", "80", "0", "8", "0", "1", "6", "4", "0", "5"]
    second = list(row)
    second[9], second[18] = "2", ""
    good = tmp_path / "good.csv"
    good.write_text("\n".join([header, ",".join(row), ",".join(second)]) + "\n")
    df = read_extract_csv(spark, str(good))
    got = {r.EmployeeNumber: r for r in df.collect()}
    assert set(got) == {1, 2} and got[1].MonthlyIncome == 5993 and got[2].MonthlyIncome is None
    assert dict(df.dtypes)["EmployeeNumber"] == "bigint"
    bad = tmp_path / "bad.csv"
    broken = list(row)
    broken[0] = "forty-one"
    bad.write_text("\n".join([header, ",".join(broken)]) + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_extract_csv(spark, str(bad)).collect()


def test_append_rows_with_column_subset(spark):
    from hrlake.sources.snapshot import append_rows

    programs, benefits = build.seed_lookups(spark)
    assert (programs.count(), benefits.count()) == (3, 5)
    more = spark.createDataFrame([(4, "Negotiation")], "training_id long, title string")
    out = append_rows(programs, more, "training_programs")
    assert out.columns == ["training_id", "title", "topic", "duration_hours"]
    rows = {r.training_id: r for r in out.collect()}
    assert len(rows) == 4 and rows[4].topic is None and rows[4].duration_hours is None
    assert rows[2].duration_hours == 40
