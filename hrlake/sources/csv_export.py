"""CSV reports with header lines, for spreadsheets and charting tools."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reports whose size is bounded by departments, months or measures are
# written as one file; the employee-level table stays split across files
# (each with its header line) so no single task writes all of it.
SMALL_REPORTS = ("dept_kpis", "performance_trend_monthly", "correlations")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header line; NULL is an empty field, empty text
    is ``""``, dates are yyyy-MM-dd, and texts keep their outer spaces.

    Returns the rows written, headers excluded, counted on their way to the files.
    """
    written = Observation()
    # Observed last, in the tasks that write, so a repeated task counts once.
    out = (df.coalesce(1) if single_file else df).observe(written, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return written.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a report written by ``write_csv``; a text may hold line breaks."""
    # With the default for NULL, empty text would be read as NULL too.
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\0")
    return reader.schema(schema).csv(path)


def export_analysis_csvs(
    folder: str,
    analytic_dataset: DataFrame,
    dept_kpis: DataFrame,
    performance_trend_monthly: DataFrame,
    correlations: DataFrame,
) -> DataFrame:
    """Write the four analysis reports as ``<folder>/<report>.csv`` and return
    (report, data lines written)."""
    reports = {
        "analytic_dataset": analytic_dataset,
        "dept_kpis": dept_kpis,
        "performance_trend_monthly": performance_trend_monthly,
        "correlations": correlations,
    }

    def write(name: str) -> tuple[str, int]:
        return name, write_csv(reports[name], f"{folder.rstrip('/')}/{name}.csv", single_file=name in SMALL_REPORTS)

    # The four writes are independent jobs; submitting them together lets
    # Spark run them side by side.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        written = list(pool.map(write, reports))
    return analytic_dataset.sparkSession.createDataFrame(written, "report string, rows long")


EXPORT_ANALYSIS_CSVS_SQL = """
SELECT 'analytic_dataset' AS report, count(*) AS rows FROM employees
UNION ALL
SELECT 'dept_kpis', count(DISTINCT d.department_name)
FROM survey_responses r JOIN employees e ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = e.department_id
UNION ALL
SELECT 'performance_trend_monthly', count(DISTINCT date_trunc('month', review_date)) FROM performance_reviews
UNION ALL
SELECT 'correlations', 6
"""
