"""Ready-to-run jobs: each takes a Spark session and the folder holding the
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler calls; each one reads only the tables
its report needs, with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.model import DEFAULT_AS_OF, SCHEMAS
from hrlake.operators import anonymous, build, colleagues, insights, numbering, quality, reporting_lines, risk, stats, trends
from hrlake.operators import features as feat
from hrlake.operators import reports as rep
from hrlake.operators import sql as sqlrun
from hrlake.plans import analysis, constraints, database
from hrlake.session import fresh_location
from hrlake.sources import csv_export, snapshot
from hrlake.sources.extract import load_hr_extract
from hrlake.sources.layout import store_by_employee
from hrlake.sources.snapshot import append_table, write_table
from hrlake.sources.tables import HR, read_extract, table_path
from hrlake.streaming import kpis


def _hr(spark: SparkSession, root: str) -> HR:
    return HR.at(spark, root)


# Business reports -------------------------------------------------------------


def latest_review(spark: SparkSession, root: str) -> DataFrame:
    return rep.latest_review(_hr(spark, root))


def department_engagement_rank(spark: SparkSession, root: str) -> DataFrame:
    return rep.department_engagement_rank(_hr(spark, root))


def engagement_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    return rep.engagement_by_tenure(_hr(spark, root))


def below_department_average(spark: SparkSession, root: str) -> DataFrame:
    return rep.below_department_average(_hr(spark, root))


def responders_without_review(spark: SparkSession, root: str) -> DataFrame:
    return rep.responders_without_review(_hr(spark, root))


def running_engagement(spark: SparkSession, root: str) -> DataFrame:
    return rep.running_engagement(_hr(spark, root))


def training_vs_performance(spark: SparkSession, root: str) -> DataFrame:
    return rep.training_vs_performance(_hr(spark, root))


def top_training_programs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rep.top_training_programs(_hr(spark, root), k)


def benefit_adoption(spark: SparkSession, root: str) -> DataFrame:
    return rep.benefit_adoption(_hr(spark, root))


def attrition_by_department(spark: SparkSession, root: str) -> DataFrame:
    return rep.attrition_by_department(_hr(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rep.score_distribution(_hr(spark, root))


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_performance(_hr(spark, root))


def reviewer_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return rep.reviewer_effectiveness(_hr(spark, root))


def no_recent_training(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    return rep.no_recent_training(_hr(spark, root), as_of, days)


def department_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return rep.department_sentiment(_hr(spark, root))


def department_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return rep.department_dashboard(_hr(spark, root))


# Analysis table and statistics --------------------------------------------------


def employee_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.employee_features(_hr(spark, root))


def features_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables at ``root`` by employee and draw the analysis table from them without a shuffle."""
    return feat.employee_features(store_by_employee(_hr(spark, root)))


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_measures(employee_features(spark, root))


def approx_describe_measures(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_describe_measures(employee_features(spark, root))


def department_kpis(spark: SparkSession, root: str) -> DataFrame:
    return feat.department_kpis(_hr(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(employee_features(spark, root))


def median_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.median_split(employee_features(spark, root))


def welch_t_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.welch_t_test(median_split(spark, root))


def recent_training_flag(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    return feat.recent_training_flag(_hr(spark, root), as_of, days)


def attrition_crosstab(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    hr = _hr(spark, root)
    return feat.attrition_crosstab(
        hr.employees.select("employee_id", "attrition"), feat.recent_training_flag(hr, as_of, days)
    )


def chi_square_test(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    return stats.chi_square_test(attrition_crosstab(spark, root, as_of, days))


def performance_trend(spark: SparkSession, root: str) -> DataFrame:
    return feat.performance_trend(_hr(spark, root))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    return stats.linear_fit(employee_features(spark, root))


def fitted_line(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    return stats.fitted_line(employee_features(spark, root), points=points)


def scatter_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.scatter_counts(employee_features(spark, root))


def salary_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return stats.histogram(_hr(spark, root).employees, "monthly_income", bins)


def tenure_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return stats.histogram(_hr(spark, root).employees, "years_at_company", bins)


def attrition_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.attrition_correlation(employee_features(spark, root))


def approx_income_quartiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    hr = _hr(spark, root)
    staff = hr.employees.select("department_id", "monthly_income").join(
        rep._departments(hr), "department_id"
    )
    return stats.approx_quartiles_by_group(staff, "department_name", "monthly_income")


# Building the database from the extract ------------------------------------------


def _valid_extract(spark: SparkSession, root: str) -> DataFrame:
    return load_hr_extract(read_extract(spark, root))[0]


def load_hr_extract_job(spark: SparkSession, root: str, quarantine_at: str | None = None) -> DataFrame:
    """Valid extract rows, one per employee number.

    The other rows are written with their reasons to ``quarantine_at``, or to a
    new location.
    """
    valid, quarantine = load_hr_extract(read_extract(spark, root))
    quarantine.write.mode("overwrite").parquet(quarantine_at or fresh_location(spark, "quarantine"))
    return valid


def build_departments(spark: SparkSession, root: str) -> DataFrame:
    return build.build_departments(read_extract(spark, root))


def build_job_roles(spark: SparkSession, root: str) -> DataFrame:
    return build.build_job_roles(read_extract(spark, root))


def build_employees(spark: SparkSession, root: str) -> DataFrame:
    hr = _hr(spark, root)
    return build.build_employees(_valid_extract(spark, root), hr.departments, hr.job_roles)


def open_survey(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, surveys_at: str | None = None
) -> DataFrame:
    """Open the survey wave of ``as_of`` and write the updated table to
    ``surveys_at``, or to a new location."""
    opened = build.open_survey(_hr(spark, root).surveys, as_of)
    return write_table(opened, surveys_at or fresh_location(spark, "surveys"))


def build_survey_responses(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    hr = _hr(spark, root)
    return build.build_survey_responses(
        _valid_extract(spark, root), hr.employees, hr.surveys, as_of, seed
    )


def assign_reviewers(
    spark: SparkSession, root: str, allow_self: bool = True, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    return build.assign_reviewers(_hr(spark, root).employees, allow_self, seed)


def build_baseline_reviews(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    hr = _hr(spark, root)
    return build.build_baseline_reviews(_valid_extract(spark, root), hr.employees, as_of, seed)


def expand_training(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    hr = _hr(spark, root)
    return build.expand_training(
        _valid_extract(spark, root), hr.employees, hr.training_programs, as_of, seed
    )


def expand_benefits(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    hr = _hr(spark, root)
    return build.expand_benefits(hr.employees, hr.benefits, as_of, seed)


def assign_names(spark: SparkSession, root: str) -> DataFrame:
    """Rename placeholder employees and write the updated table to a new location."""
    named = build.assign_names(_hr(spark, root).employees)
    return write_table(named, fresh_location(spark, "employees"))


def backfill_job_id(spark: SparkSession, root: str) -> DataFrame:
    """Backfill missing job ids and write the updated table to a new location."""
    hr = _hr(spark, root)
    filled = build.backfill_job_id(hr.employees, _valid_extract(spark, root), hr.job_roles)
    return write_table(filled, fresh_location(spark, "employees"))


def month_grid(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, months_back: int = 18) -> DataFrame:
    return build.month_grid(_hr(spark, root).employees, as_of, months_back)


def sample_review_months(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    months_back: int = 18,
    seed: int = build.DEFAULT_SEED,
) -> DataFrame:
    return build.sample_review_months(_hr(spark, root).employees, as_of, months_back, seed)


def append_review_history(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = build.DEFAULT_SEED,
    reviews_at: str | None = None,
) -> DataFrame:
    """Generate missing review history and return the added rows.

    With ``reviews_at``, a reviews table, its history is completed and the rows
    are appended to it; running again adds nothing. Otherwise the reviews at
    ``root`` stay untouched and the added rows are a table of their own.
    """
    hr = _hr(spark, root)
    reviews = spark.read.schema(SCHEMAS["performance_reviews"]).parquet(reviews_at) if reviews_at else hr.performance_reviews
    # Written on their own first, so that appending them can't change what was computed.
    added = write_table(
        build.append_review_history(hr.employees, reviews, as_of, seed),
        fresh_location(spark, "review_history"),
    )
    if reviews_at:
        append_table(added, reviews_at)
    return added


def assign_review_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    return numbering.assign_review_ids(_hr(spark, root).performance_reviews, start)


# Storage, audit and overview ----------------------------------------------------


def create_hr_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the ten tables as a typed snapshot in a new location; rows read back."""
    return snapshot.create_hr_tables(_hr(spark, root), fresh_location(spark, "snapshot"))


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_constraints(_hr(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_hr(spark, root))


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables at ``root`` in a new location without rows that break a rule."""
    return constraints.enforce_constraints(_hr(spark, root), fresh_location(spark, "constrained"))


def employee_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return quality.employee_preview(_hr(spark, root), n)


# Whole runs -------------------------------------------------------------------


def build_hr_database(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    """Build a new database snapshot from the extract at ``root``."""
    return database.build_hr_database(
        spark, read_extract(spark, root), fresh_location(spark, "hr-database"), as_of, seed
    )


def hr_analysis_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the analysis over the tables at ``root``; outputs go to a new location."""
    return analysis.hr_analysis_report(_hr(spark, root), fresh_location(spark, "hr-analysis"), as_of)


def extract_to_reports(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = build.DEFAULT_SEED
) -> DataFrame:
    """Extract at ``root`` to snapshot to analysis, in a new location."""
    return analysis.extract_to_reports(
        spark, read_extract(spark, root), fresh_location(spark, "hr-run"), as_of, seed
    )


def export_analysis_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Write the four chart tables of the tables at ``root`` as CSV reports."""
    hr = _hr(spark, root)
    features = write_table(feat.employee_features(hr), fresh_location(spark, "features"))
    return csv_export.export_analysis_csvs(
        fresh_location(spark, "hr-csv"),
        features,
        feat.department_kpis(hr),
        feat.performance_trend(hr),
        stats.correlation_matrix(features),
    )


def run_sql_query(
    spark: SparkSession, root: str, sql: str = sqlrun.HEADCOUNT_SQL, params: dict | None = None
) -> DataFrame:
    """Run SQL over the ten tables at ``root`` (default: headcount per department)."""
    return sqlrun.run_sql(_hr(spark, root), sql, params if params is not None else {"min_headcount": 1})


# Streams --------------------------------------------------------------------------


def stream_department_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stream the responses table at ``root`` into a new department KPI table."""
    hr = _hr(spark, root)
    return kpis.stream_department_sentiment(
        spark,
        table_path(root, "survey_responses"),
        hr.employees,
        hr.departments,
        fresh_location(spark, "stream-department-sentiment"),
        fresh_location(spark, "stream-department-sentiment-checkpoint"),
    )


def stream_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reviews table at ``root`` into a new monthly trend table."""
    return kpis.stream_monthly_performance(
        spark,
        table_path(root, "performance_reviews"),
        fresh_location(spark, "stream-monthly-performance"),
        fresh_location(spark, "stream-monthly-performance-checkpoint"),
    )


def stream_latest_review(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reviews table at ``root`` into a new latest-review table."""
    return kpis.stream_latest_review(
        spark,
        table_path(root, "performance_reviews"),
        fresh_location(spark, "stream-latest-review"),
        fresh_location(spark, "stream-latest-review-checkpoint"),
    )


# Further workforce questions --------------------------------------------------------


def attrition_by_tenure_band(spark: SparkSession, root: str) -> DataFrame:
    return insights.attrition_by_tenure_band(_hr(spark, root))


def training_completion_by_program(spark: SparkSession, root: str) -> DataFrame:
    return insights.training_completion_by_program(_hr(spark, root))


def reviewer_load(spark: SparkSession, root: str) -> DataFrame:
    return insights.reviewer_load(_hr(spark, root))


def survey_participation_by_wave(spark: SparkSession, root: str) -> DataFrame:
    return insights.survey_participation_by_wave(_hr(spark, root))


def benefit_enrollment_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.benefit_enrollment_trend(_hr(spark, root))


def engagement_change(spark: SparkSession, root: str) -> DataFrame:
    return insights.engagement_change(_hr(spark, root))


def leaver_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.leaver_profile(employee_features(spark, root))


def manager_span(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return insights.manager_span(_hr(spark, root), as_of)


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    return write_table(employee_features(spark, root), fresh_location(spark, "features"))


def attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.attrition_risk(_stored_features(spark, root))


def check_attrition_model(spark: SparkSession, root: str) -> DataFrame:
    return risk.check_attrition_model(_stored_features(spark, root))


def recommend_training(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365, k: int = 3) -> DataFrame:
    return colleagues.recommend_training(_hr(spark, root), as_of, days, k)


def pay_equity(spark: SparkSession, root: str) -> DataFrame:
    return colleagues.pay_equity(_hr(spark, root))


def reporting_line_attrition(spark: SparkSession, root: str) -> DataFrame:
    return reporting_lines.reporting_line_attrition(_hr(spark, root))


def publish_anonymous_dataset(spark: SparkSession, root: str, k: int = 5, path: str | None = None) -> DataFrame:
    """Write the analysis table, with no employee recognisable, to ``path`` or a new location."""
    published = anonymous.anonymous_dataset(_stored_features(spark, root), k)
    return write_table(published, path or fresh_location(spark, "published"), mode="errorifexists")


def training_impact(spark: SparkSession, root: str) -> DataFrame:
    return trends.training_impact(_hr(spark, root))


def department_performance_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.department_performance_trend(_hr(spark, root))


def department_engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.department_engagement_trend(_hr(spark, root))


def benefit_enrollments_by_department(spark: SparkSession, root: str) -> DataFrame:
    return trends.benefit_enrollments_by_department(_hr(spark, root))
