"""The workforce analysis run as one job, and the end-to-end run from extract.

The analysis table is written once and read back, so the dozen statistics
that follow all start from stored rows (one row per employee) instead of
recomputing the fact aggregations, and none is lost with an executor. Each
statistic reduces that table to a few rows, which are written as small JSON
reports; the four chart tables are exported as CSV.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hrlake.model import DEFAULT_AS_OF
from hrlake.operators import build
from hrlake.operators import features as feat
from hrlake.operators import quality, stats
from hrlake.plans.database import build_hr_database
from hrlake.sources.csv_export import export_analysis_csvs
from hrlake.sources.tables import HR


# Small report jobs submitted at the same time.
REPORT_THREADS = 4


def _write_small(df: DataFrame, path: str) -> None:
    """Write a report of a few rows as one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def hr_analysis_report(hr: HR, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the analysis over ``hr`` and write its outputs under ``folder``.

    Writes ``features`` (the analysis table), ``report/<name>`` for the row
    counts, preview, descriptive statistics, correlations, both tests, the
    fit, fitted line, scatter counts and crosstab, and ``csv/<report>.csv``
    for the four chart tables. Returns the analysis table. Undefined
    statistics come out as NULL and the job still completes.
    """
    spark = hr.spark
    out = folder.rstrip("/")
    feat.employee_features(hr).write.mode("overwrite").parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")

    split = feat.median_split(features)
    flags = feat.recent_training_flag(hr, as_of)
    cells = feat.attrition_crosstab(features, flags)
    kpis = feat.department_kpis(hr)
    trend = feat.performance_trend(hr)
    corr = stats.correlation_matrix(features)
    reports = {
        "table_row_counts": quality.table_row_counts(hr),
        "employee_preview": quality.employee_preview(hr),
        "describe_measures": stats.describe_measures(features),
        "correlation_matrix": corr,
        "welch_t_test": stats.welch_t_test(split),
        "attrition_crosstab": cells,
        "chi_square_test": stats.chi_square_test(cells),
        "linear_fit": stats.linear_fit(features),
        "fitted_line": stats.fitted_line(features),
        "scatter_counts": stats.scatter_counts(features),
    }
    # The reports are independent small jobs over the stored table; submitting
    # them together lets Spark run them side by side instead of one by one.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        futures = [
            pool.submit(_write_small, df, f"{out}/report/{name}") for name, df in reports.items()
        ]
        futures.append(
            pool.submit(
                lambda: _write_small(
                    export_analysis_csvs(f"{out}/csv", features, kpis, trend, corr),
                    f"{out}/report/exported_csvs",
                )
            )
        )
        for f in futures:
            f.result()
    return features


def extract_to_reports(
    spark: SparkSession,
    raw: DataFrame,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = build.DEFAULT_SEED,
) -> DataFrame:
    """Build the database from ``raw`` into ``<folder>/snapshot``, then run the
    analysis on it into ``<folder>/analysis``; returns the analysis table."""
    snapshot = f"{folder.rstrip('/')}/snapshot"
    build_hr_database(spark, raw, snapshot, as_of, seed)
    return hr_analysis_report(HR.at(spark, snapshot), f"{folder.rstrip('/')}/analysis", as_of)


# What the end-to-end run returns, stated over the raw extract: the baseline
# review (dated as_of) is each employee's latest, and the single generated
# response carries the extract's satisfaction fields, so no generated value
# shows through.
EXTRACT_TO_REPORTS_SQL = """
WITH d0 AS (SELECT DISTINCT * FROM hr_extract),
c0 AS (SELECT EmployeeNumber, count(*) AS n FROM d0 WHERE EmployeeNumber IS NOT NULL GROUP BY 1),
valid AS (SELECT d0.* FROM d0 JOIN c0 ON c0.EmployeeNumber = d0.EmployeeNumber WHERE c0.n = 1)
SELECT EmployeeNumber AS employee_id, Department AS department_name, JobRole AS job_title,
       YearsAtCompany AS years_at_company, MonthlyIncome AS monthly_income, Attrition AS attrition,
       PerformanceRating AS latest_perf_score,
       CAST(greatest(coalesce(TrainingTimesLastYear, 0), 0) AS BIGINT) AS trainings_count,
       EnvironmentSatisfaction AS latest_engagement, JobSatisfaction AS latest_satisfaction
FROM valid
"""
