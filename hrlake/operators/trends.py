"""Department trends over time and the effect of training on review scores.

Facts are reduced per employee with map-side partial aggregation before they
meet the staff table, so an employee with very many rows counts as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.exprs import dedupe, mean2
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.reports import _sql_mean2
from hrlake.sources.tables import HR


def _staff_departments(hr: HR) -> DataFrame:
    departments = bounded_broadcast(hr.departments.select("department_id", "department_name"))
    return hr.employees.select("employee_id", "department_id").join(departments, "department_id").drop(
        "department_id"
    )


def department_performance_trend(hr: HR) -> DataFrame:
    """Mean review score and number of reviews per department and month.

    Reviews count for the employee's present department; the mean leaves out
    NULL scores, the number doesn't.
    """
    reviews = dedupe(hr.performance_reviews.select("review_id", "employee_id", "review_date", "score"), "review_id")
    monthly = reviews.groupBy("employee_id", F.trunc("review_date", "month").alias("month")).agg(
        F.sum("score").alias("total"), F.count("score").alias("scored"), F.count(F.lit(1)).alias("n")
    )
    return (
        monthly.join(_staff_departments(hr), "employee_id")
        .groupBy("department_name", "month")
        .agg(mean2(F.sum("total"), F.sum("scored")).alias("avg_score"), F.sum("n").alias("reviews"))
        .orderBy("department_name", "month")
    )


DEPARTMENT_PERFORMANCE_TREND_SQL = f"""
SELECT d.department_name, CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       {_sql_mean2('sum(r.score)', 'count(r.score)')} AS avg_score,
       count(*) AS reviews
FROM (SELECT DISTINCT * FROM performance_reviews) r
JOIN employees e USING (employee_id) JOIN departments d USING (department_id)
GROUP BY 1, 2
"""


def department_engagement_trend(hr: HR) -> DataFrame:
    """Mean engagement per department and survey wave, with the change since the
    department's previous wave of the same type.

    Waves are ordered by year, quarter and id. Surveys without a year or
    quarter have no place in that order, so they have no change and are never
    a previous wave.
    """
    responses = dedupe(
        hr.survey_responses.select("response_id", "employee_id", "survey_id", "engagement_score"), "response_id"
    )
    per_employee = responses.groupBy("employee_id", "survey_id").agg(
        F.sum("engagement_score").alias("total"),
        F.count("engagement_score").alias("scored"),
        F.count(F.lit(1)).alias("n"),
    )
    waves = (
        per_employee.join(_staff_departments(hr), "employee_id")
        .groupBy("department_name", "survey_id")
        .agg(
            mean2(F.sum("total"), F.sum("scored")).alias("avg_engagement"),
            F.sum("n").alias("responses"),
        )
        .join(bounded_broadcast(hr.surveys), "survey_id")
    )
    dated = F.col("year").isNotNull() & F.col("quarter").isNotNull()
    series = Window.partitionBy("department_name", "survey_type", dated).orderBy("year", "quarter", "survey_id")
    change = F.col("avg_engagement") - F.lag("avg_engagement").over(series)
    return waves.select(
        "department_name",
        "survey_id",
        "survey_type",
        "year",
        "quarter",
        "avg_engagement",
        "responses",
        F.when(dated, change).cast("decimal(4,2)").alias("engagement_change"),
    ).orderBy("department_name", "survey_id")


DEPARTMENT_ENGAGEMENT_TREND_SQL = f"""
WITH g AS (
  SELECT d.department_name, s.survey_id, s.survey_type, s.year, s.quarter,
         {_sql_mean2('sum(r.engagement_score)', 'count(r.engagement_score)')} AS avg_engagement,
         count(*) AS responses
  FROM (SELECT DISTINCT * FROM survey_responses) r
  JOIN surveys s USING (survey_id) JOIN employees e USING (employee_id) JOIN departments d USING (department_id)
  GROUP BY ALL),
p AS (
  SELECT department_name, survey_id, lag(avg_engagement) OVER (
           PARTITION BY department_name, survey_type ORDER BY year, quarter, survey_id) AS before
  FROM g WHERE year IS NOT NULL AND quarter IS NOT NULL)
SELECT g.*, CAST(g.avg_engagement - p.before AS DECIMAL(4, 2)) AS engagement_change
FROM g LEFT JOIN p USING (department_name, survey_id)
"""


def benefit_enrollments_by_department(hr: HR) -> DataFrame:
    """Enrolments and active enrolments per department and benefit type.

    Benefits without a type form one group per department.
    """
    enrolled = dedupe(
        hr.employee_benefits.select(
            "record_id", "employee_id", "benefit_id", (F.col("status") == "Active").alias("active")
        ),
        "record_id",
    )
    per_employee = enrolled.groupBy("employee_id", "benefit_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("active").alias("a")
    )
    types = bounded_broadcast(hr.benefits.select("benefit_id", "benefit_type"))
    return (
        per_employee.join(types, "benefit_id")
        .join(_staff_departments(hr), "employee_id")
        .groupBy("department_name", "benefit_type")
        .agg(F.sum("n").alias("total_enrollments"), F.sum("a").alias("active_enrollments"))
        .orderBy("department_name", "benefit_type")
    )


BENEFIT_ENROLLMENTS_BY_DEPARTMENT_SQL = """
SELECT d.department_name, b.benefit_type, count(*) AS total_enrollments,
       count(*) FILTER (WHERE x.status = 'Active') AS active_enrollments
FROM (SELECT DISTINCT * FROM employee_benefits) x
JOIN benefits b USING (benefit_id) JOIN employees e USING (employee_id) JOIN departments d USING (department_id)
GROUP BY 1, 2
"""


def _signed_mean2(total: Column, n: Column) -> Column:
    return F.when(total < 0, -mean2(-total, n)).otherwise(mean2(total, n)).cast("decimal(4,2)")


def training_impact(hr: HR) -> DataFrame:
    """Mean review score before and after training, per program title and whether
    the training was completed.

    An enrolment counts when its employee has a scored review on an earlier and
    on a later day; the nearest ones are compared. Reviews and enrolments are
    first reduced to one row per employee and day, so the windows that look for
    neighbours never hold more rows than the calendar has days.
    """
    reviews = (
        hr.performance_reviews.where(F.col("employee_id").isNotNull() & F.col("score").isNotNull())
        .groupBy("employee_id", F.col("review_date").alias("day"))
        .agg(
            F.min(F.struct("review_id", "score"))["score"].alias("first_score"),
            F.max(F.struct("review_id", "score"))["score"].alias("last_score"),
        )
    )
    enrolled = dedupe(
        hr.employee_training.where(F.col("employee_id").isNotNull()).select(
            "record_id",
            "employee_id",
            "training_id",
            F.col("enrollment_date").alias("day"),
            F.coalesce(F.col("completion_status") == "Completed", F.lit(False)).alias("completed"),
        ),
        "record_id",
    )
    enrolled = enrolled.groupBy("employee_id", "day", "training_id", "completed").agg(F.count(F.lit(1)).alias("n"))
    days = (
        enrolled.select("employee_id", "day")
        .unionByName(reviews, allowMissingColumns=True)
        .groupBy("employee_id", "day")
        .agg(F.max("first_score").alias("first_score"), F.max("last_score").alias("last_score"))
    )

    def nearest(score: str, order: Column) -> Column:
        others = Window.partitionBy("employee_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(score, ignorenulls=True).over(others)

    compared = days.select(
        "employee_id",
        "day",
        nearest("last_score", F.col("day").asc()).alias("before"),
        nearest("first_score", F.col("day").desc()).alias("after"),
    ).where(F.col("before").isNotNull() & F.col("after").isNotNull())
    titles = bounded_broadcast(hr.training_programs.select("training_id", "title"))
    n, before, after = F.sum("n"), F.sum(F.col("n") * F.col("before")), F.sum(F.col("n") * F.col("after"))
    return (
        enrolled.join(titles, "training_id")
        .join(compared, ["employee_id", "day"])
        .groupBy("title", "completed")
        .agg(n.alias("enrollments"), before.alias("b"), after.alias("a"))
        .select(
            "title",
            "completed",
            "enrollments",
            mean2(F.col("b"), F.col("enrollments")).alias("avg_before"),
            mean2(F.col("a"), F.col("enrollments")).alias("avg_after"),
            _signed_mean2(F.col("a") - F.col("b"), F.col("enrollments")).alias("avg_change"),
        )
        .orderBy("title", "completed")
    )


TRAINING_IMPACT_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, employee_id, review_date, score FROM performance_reviews
           WHERE score IS NOT NULL),
x AS (
  SELECT p.title, t.completion_status IS NOT DISTINCT FROM 'Completed' AS completed,
         (SELECT arg_max(score, (review_date, review_id)) FROM r
          WHERE r.employee_id = t.employee_id AND r.review_date < t.enrollment_date) AS b,
         (SELECT arg_min(score, (review_date, review_id)) FROM r
          WHERE r.employee_id = t.employee_id AND r.review_date > t.enrollment_date) AS a
  FROM (SELECT DISTINCT * FROM employee_training) t JOIN training_programs p USING (training_id))
SELECT title, completed, count(*) AS enrollments,
       {_sql_mean2('sum(b)', 'count(*)')} AS avg_before,
       {_sql_mean2('sum(a)', 'count(*)')} AS avg_after,
       sign(sum(a - b)) * {_sql_mean2('abs(sum(a - b))', 'count(*)')} AS avg_change
FROM x WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
"""
