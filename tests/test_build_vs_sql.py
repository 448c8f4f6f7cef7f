"""Deterministic build steps and overviews equal their DuckDB statements."""

from __future__ import annotations

import pytest

from hrlake import jobs
from hrlake.operators import build, numbering, quality
from hrlake.sources import extract

from conftest import assert_same_rows, duck

CASES = {
    "load_hr_extract_job": (extract.LOAD_HR_EXTRACT_SQL, False),
    "build_departments": (build.BUILD_DEPARTMENTS_SQL, False),
    "build_job_roles": (build.BUILD_JOB_ROLES_SQL, False),
    "build_employees": (build.BUILD_EMPLOYEES_SQL, False),
    "open_survey": (build.OPEN_SURVEY_SQL, False),
    "month_grid": (build.MONTH_GRID_SQL, False),
    "backfill_job_id": (build.BACKFILL_JOB_ID_SQL, False),
    "assign_review_ids": (numbering.ASSIGN_REVIEW_IDS_SQL, False),
    "table_row_counts": (quality.TABLE_ROW_COUNTS_SQL, False),
    "employee_preview": (quality.EMPLOYEE_PREVIEW_SQL, True),
    "audit_constraints": (quality.AUDIT_CONSTRAINTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_step_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    sql, ordered = CASES[name]
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)
