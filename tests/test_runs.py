"""Whole runs: database build, analysis report, end to end, CSV export, SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hrlake import jobs
from hrlake.model import TABLES
from hrlake.operators import build
from hrlake.operators.numbering import dense_number
from hrlake.plans import analysis
from hrlake.plans.database import build_hr_database
from hrlake.sources import csv_export, snapshot
from hrlake.sources.tables import HR, read_extract

from conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_end_to_end_matches_extract(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = analysis.extract_to_reports(spark, read_extract(spark, root), str(tmp_path), "2026-12-31", 42)
    want = duck(root).execute(analysis.EXTRACT_TO_REPORTS_SQL).fetchall()
    assert_same_rows(got.collect(), want)
    for name in ("analytic_dataset", "dept_kpis", "performance_trend_monthly", "correlations"):
        files = [f for f in os.listdir(tmp_path / "analysis" / "csv" / f"{name}.csv") if f.endswith(".csv")]
        assert files
    header = open(
        next(
            os.path.join(tmp_path / "analysis" / "csv" / "correlations.csv", f)
            for f in os.listdir(tmp_path / "analysis" / "csv" / "correlations.csv")
            if f.endswith(".csv")
        )
    ).readline()
    assert header.startswith("measure,years_at_company")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_database_build_rules_and_rerun(spark, request, which, tmp_path):
    raw = read_extract(spark, request.getfixturevalue(which))
    folder = str(tmp_path / "snap")
    first = {r.table: r.rows for r in build_hr_database(spark, raw, folder, "2026-12-31", 42).collect()}
    hr = HR.at(spark, folder)
    audit = hr.spark.read.parquet(os.path.join(folder, "audit.parquet"))
    bad = audit.where((F.col("violations") > 0) & F.col("rule").isin("not_null", "unique", "foreign_key"))
    assert bad.count() == 0, bad.collect()
    assert first["surveys"] == 1 and first["training_programs"] == 3 and first["benefits"] == 5
    n_emp = first["employees"]
    per = hr.performance_reviews.groupBy("employee_id").count()
    assert per.agg(F.min("count"), F.max("count")).first() == (2, 5)
    assert per.count() == n_emp
    # A rerun on the finished snapshot writes the same tables and appends nothing.
    again = {r.table: r.rows for r in build_hr_database(spark, raw, folder, "2026-12-31", 42).collect()}
    assert again == first


def test_a_build_numbers_the_colleagues_of_a_department_once(spark, sf0001, tmp_path, monkeypatch):
    numbered = []

    def number(df, order, id_col, *args, **kwargs):
        numbered.append(id_col)
        return dense_number(df, order, id_col, *args, **kwargs)

    monkeypatch.setattr(build, "dense_number", number)
    build_hr_database(spark, read_extract(spark, sf0001), str(tmp_path), "2026-12-31", 42)
    assert numbered.count("_g") == 1
    staff = HR.at(spark, str(tmp_path)).employees
    reviews = spark.read.parquet(str(tmp_path / "stage_review_history.parquet")).select("employee_id", "reviewer_id").distinct()
    assert_same_rows(reviews.collect(), build.assign_reviewers(staff, allow_self=False, seed=42).collect())


@pytest.mark.parametrize(
    "name, sql",
    [
        ("create_hr_tables", snapshot.CREATE_HR_TABLES_SQL),
        ("export_analysis_csvs", csv_export.EXPORT_ANALYSIS_CSVS_SQL),
    ],
)
def test_sinks_match_sql(spark, sf001, name, sql):
    got = getattr(jobs, name)(spark, sf001).collect()
    assert_same_rows(got, duck(sf001).execute(sql).fetchall())


def test_run_sql_binds_parameters(spark, sf001):
    big = jobs.run_sql_query(spark, sf001, params={"min_headcount": 500}).collect()
    everyone = jobs.run_sql_query(spark, sf001).collect()
    assert 0 < len(big) < len(everyone)
    assert all(r.headcount >= 500 for r in big)


def test_run_sql_leaves_the_views_of_the_caller_alone(spark, sf001):
    spark.range(3).createOrReplaceTempView("employees")
    try:
        report = jobs.run_sql_query(spark, sf001)
        with pytest.raises(AnalysisException):
            jobs.run_sql_query(spark, sf001, "SELECT no_such_column FROM employees", {})
        assert spark.table("employees").count() == 3 and report.count() > 0
        assert {t.name for t in spark.catalog.listTables() if t.isTemporary} & set(TABLES) == {"employees"}
    finally:
        spark.catalog.dropTempView("employees")
