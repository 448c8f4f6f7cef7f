"""Physical plans of the jobs stay JVM-side and never pair rows blindly:
no Python UDF, no Cartesian product, no nested-loop join."""

from __future__ import annotations

import inspect
import re

import pytest

from hrlake import jobs

# Jobs that write as part of running; their plans are checked through the
# operators they share with the read-only jobs.
WRITING = {
    "assign_names", "backfill_job_id", "append_review_history", "create_hr_tables",
    "build_hr_database", "hr_analysis_report", "extract_to_reports", "export_analysis_csvs",
    "enforce_constraints", "attrition_risk", "features_by_employee",
    "check_attrition_model", "publish_anonymous_dataset",
    "stream_department_sentiment", "stream_monthly_performance", "stream_latest_review",
}
READ_ONLY = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in WRITING
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_pairing(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    found = [op for op in FORBIDDEN if op in text]
    assert not found, found


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.attrition_by_department(spark, sf0001))
    assert "ReadSchema: struct<department_id:bigint,attrition:string>" in text
    text = plan_text(jobs.no_recent_training(spark, sf0001))
    assert "PushedFilters: [IsNotNull(enrollment_date), GreaterThanOrEqual(enrollment_date," in text


def test_audit_scans_each_fact_table_at_most_twice(spark, sf0001):
    text = plan_text(jobs.audit_constraints(spark, sf0001))
    for table in ("performance_reviews", "survey_responses", "employee_training", "employee_benefits"):
        assert 1 <= len(re.findall(rf"Location: .*/{table}\.parquet", text)) <= 2, table
