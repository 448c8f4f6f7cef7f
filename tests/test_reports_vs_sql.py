"""Each report equals its DuckDB statement over the same tables, on the
regular test tables and on the small table set with NULLs, copies and
repeated keys."""

from __future__ import annotations

import pytest

from hrlake import jobs
from hrlake.operators import insights, stats, trends
from hrlake.operators import reports as rep

from conftest import assert_same_rows, duck

ORDERED = {
    "latest_review": False,  # full_name ties make the order partial
    "department_engagement_rank": True,
    "engagement_by_tenure": True,
    "below_department_average": False,
    "responders_without_review": False,
    "running_engagement": True,
    "training_vs_performance": False,
    "top_training_programs": True,
    "benefit_adoption": True,
    "attrition_by_department": True,
    "score_distribution": True,
    "monthly_performance": True,
    "reviewer_effectiveness": False,
    "no_recent_training": False,
    "department_sentiment": True,
    "department_dashboard": True,
    "employee_features": False,
    "department_kpis": True,
    "recent_training_flag": False,
    "performance_trend": True,
    "attrition_crosstab": False,
    "attrition_by_tenure_band": True,
    "training_completion_by_program": True,
    "reviewer_load": False,
    "survey_participation_by_wave": True,
    "benefit_enrollment_trend": True,
    "median_split": False,
    "scatter_counts": False,
    "linear_fit": False,
    "fitted_line": True,
    "salary_histogram": True,
    "tenure_histogram": True,
    "describe_measures": True,
    "correlation_matrix": True,
    "attrition_correlation": True,
    "engagement_change": False,
    "leaver_profile": True,
    "manager_span": False,
    "training_impact": False,
    "department_performance_trend": False,
    "department_engagement_trend": False,
    "benefit_enrollments_by_department": False,
}

SQL = {
    "latest_review": rep.LATEST_REVIEW_SQL,
    "department_engagement_rank": rep.DEPARTMENT_ENGAGEMENT_RANK_SQL,
    "engagement_by_tenure": rep.ENGAGEMENT_BY_TENURE_SQL,
    "below_department_average": rep.BELOW_DEPARTMENT_AVERAGE_SQL,
    "responders_without_review": rep.RESPONDERS_WITHOUT_REVIEW_SQL,
    "running_engagement": rep.RUNNING_ENGAGEMENT_SQL,
    "training_vs_performance": rep.TRAINING_VS_PERFORMANCE_SQL,
    "top_training_programs": rep.TOP_TRAINING_PROGRAMS_SQL,
    "benefit_adoption": rep.BENEFIT_ADOPTION_SQL,
    "attrition_by_department": rep.ATTRITION_BY_DEPARTMENT_SQL,
    "score_distribution": rep.SCORE_DISTRIBUTION_SQL,
    "monthly_performance": rep.MONTHLY_PERFORMANCE_SQL,
    "reviewer_effectiveness": rep.REVIEWER_EFFECTIVENESS_SQL,
    "no_recent_training": rep.NO_RECENT_TRAINING_SQL,
    "department_sentiment": rep.DEPARTMENT_SENTIMENT_SQL,
    "department_dashboard": rep.DEPARTMENT_DASHBOARD_SQL,
    "attrition_by_tenure_band": insights.ATTRITION_BY_TENURE_BAND_SQL,
    "training_completion_by_program": insights.TRAINING_COMPLETION_BY_PROGRAM_SQL,
    "reviewer_load": insights.REVIEWER_LOAD_SQL,
    "survey_participation_by_wave": insights.SURVEY_PARTICIPATION_BY_WAVE_SQL,
    "benefit_enrollment_trend": insights.BENEFIT_ENROLLMENT_TREND_SQL,
    "salary_histogram": stats.SALARY_HISTOGRAM_SQL,
    "tenure_histogram": stats.TENURE_HISTOGRAM_SQL,
    "engagement_change": insights.ENGAGEMENT_CHANGE_SQL,
    "manager_span": insights.MANAGER_SPAN_SQL,
    "training_impact": trends.TRAINING_IMPACT_SQL,
    "department_performance_trend": trends.DEPARTMENT_PERFORMANCE_TREND_SQL,
    "department_engagement_trend": trends.DEPARTMENT_ENGAGEMENT_TREND_SQL,
    "benefit_enrollments_by_department": trends.BENEFIT_ENROLLMENTS_BY_DEPARTMENT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root).execute(SQL[name]).fetchall()
    assert_same_rows(got, want, ordered=ORDERED[name], tol=1e-9)
