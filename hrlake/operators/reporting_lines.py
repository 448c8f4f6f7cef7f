"""Headcount and attrition of everyone below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.exprs import latest, pct2
from hrlake.operators.reports import _sql_pct2
from hrlake.session import copy_location
from hrlake.sources.tables import HR


def managers(hr: HR) -> DataFrame:
    """``employee_id, manager_id``: the reviewer of the latest review by someone of a higher level."""
    staff = hr.employees.select("employee_id", "job_level")
    above = staff.select(F.col("employee_id").alias("reviewer_id"), F.col("job_level").alias("level_above"))
    reviews = hr.performance_reviews.select("employee_id", "reviewer_id", "review_date", "review_id")
    return (
        reviews.join(staff, "employee_id")
        .join(above, "reviewer_id")
        .where(F.col("level_above") > F.col("job_level"))
        .groupBy("employee_id")
        .agg(latest("review_date", "review_id", "reviewer_id").alias("last"))
        .select("employee_id", F.col("last.reviewer_id").alias("manager_id"))
    )


def reporting_line_attrition(hr: HR) -> DataFrame:
    """One row per manager: direct reports, all reports however far below, the steps
    down to the furthest, and how many of all reports left.

    Managers are of a higher level than their reports, so lines never form a
    ring. Totals climb one step at a time and add up at each manager, so each
    step moves at most one row per manager; it is stored before the next.
    """
    spark = hr.spark
    folder = copy_location(spark, "reporting-lines")
    left = F.coalesce(F.col("attrition") == "Yes", F.lit(False)).cast("long")
    reports = managers(hr).join(hr.employees.select("employee_id", left.alias("leavers")), "employee_id")
    reports.write.parquet(f"{folder}/managers")
    line = spark.read.parquet(f"{folder}/managers")

    moving, step = line.withColumn("reports", F.lit(1).cast("long")), 1
    while True:
        path = f"{folder}/totals/step={step}"
        moving.groupBy("manager_id").agg(F.sum("reports").alias("reports"), F.sum("leavers").alias("leavers")).write.parquet(path)
        arrived = spark.read.parquet(path)
        if arrived.isEmpty():
            break
        up = line.select(F.col("employee_id").alias("below"), F.col("manager_id").alias("above"))
        moving = arrived.join(up, F.col("manager_id") == F.col("below")).select(F.col("above").alias("manager_id"), "reports", "leavers")
        step += 1

    return (
        spark.read.schema("manager_id long, reports long, leavers long, step int")
        .parquet(f"{folder}/totals")
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(
            F.sum(F.when(F.col("step") == 1, F.col("reports"))).alias("direct_reports"),
            F.sum("reports").alias("all_reports"),
            F.max("step").alias("levels"),
            F.sum("leavers").alias("leavers"),
        )
        .withColumn("attrition_pct", pct2(F.col("leavers"), F.col("all_reports")))
    )


REPORTING_LINE_ATTRITION_SQL = f"""
WITH RECURSIVE manager AS (
  SELECT r.employee_id, arg_max(r.reviewer_id, (r.review_date, r.review_id)) AS manager_id
  FROM performance_reviews r
  JOIN employees e ON e.employee_id = r.employee_id
  JOIN employees m ON m.employee_id = r.reviewer_id AND m.job_level > e.job_level
  GROUP BY 1),
below AS (
  SELECT manager_id, employee_id, 1 AS step FROM manager
  UNION ALL
  SELECT m.manager_id, b.employee_id, b.step + 1 FROM below b JOIN manager m ON m.employee_id = b.manager_id),
g AS (
  SELECT b.manager_id AS employee_id, count(*) FILTER (WHERE step = 1) AS direct_reports, count(*) AS all_reports,
         max(step) AS levels, count(*) FILTER (WHERE e.attrition = 'Yes') AS leavers
  FROM below b JOIN employees e ON e.employee_id = b.employee_id GROUP BY 1)
SELECT *, {_sql_pct2('leavers', 'all_reports')} AS attrition_pct FROM g
"""
