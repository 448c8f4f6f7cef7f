"""Further workforce questions over the same tables, built the same way as the
business reports: facts deduplicated by id and reduced with map-side partial
aggregation before any join, lookups broadcast only after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.functions.exprs import dedupe, pct2
from hrlake.model import DEFAULT_AS_OF
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.reports import _sql_pct2
from hrlake.sources.tables import HR


def tenure_band() -> Column:
    """Years at the company as '0-1', '2-4' or '5+', the last also for NULL."""
    y = F.col("years_at_company")
    return F.when(y < 2, "0-1").when(y < 5, "2-4").otherwise("5+")


def attrition_by_tenure_band(hr: HR) -> DataFrame:
    """Leavers, headcount and attrition percentage per job title and tenure band
    (under 2 years '0-1', under 5 '2-4', else '5+', NULL tenure included)."""
    roles = bounded_broadcast(hr.job_roles.select("job_id", "job_title"))
    staff = hr.employees.select("job_id", "years_at_company", "attrition").join(roles, "job_id")
    return (
        staff.groupBy("job_title", tenure_band().alias("tenure_band"))
        .agg(
            F.count_if(F.col("attrition") == "Yes").alias("leavers"),
            F.count(F.lit(1)).alias("headcount"),
        )
        .withColumn("attrition_pct", pct2(F.col("leavers"), F.col("headcount")))
        .orderBy("job_title", "tenure_band")
    )


ATTRITION_BY_TENURE_BAND_SQL = f"""
WITH g AS (
  SELECT j.job_title,
         CASE WHEN e.years_at_company < 2 THEN '0-1' WHEN e.years_at_company < 5 THEN '2-4'
              ELSE '5+' END AS tenure_band,
         count(CASE WHEN e.attrition = 'Yes' THEN 1 END) AS leavers, count(*) AS headcount
  FROM employees e JOIN job_roles j ON j.job_id = e.job_id GROUP BY 1, 2)
SELECT job_title, tenure_band, leavers, headcount, {_sql_pct2('leavers', 'headcount')} AS attrition_pct
FROM g ORDER BY job_title, tenure_band
"""


def training_completion_by_program(hr: HR) -> DataFrame:
    """Enrolments per program title by completion status ('Completed',
    'In Progress', 'Not Started', exact text), and the completed share;
    titles without enrolments give zeros and a NULL share."""
    status = F.col("completion_status")
    enrolled = hr.employee_training.select(
        "record_id",
        "training_id",
        (status == "Completed").alias("completed"),
        (status == "In Progress").alias("in_progress"),
        (status == "Not Started").alias("not_started"),
    )
    per_program = dedupe(enrolled, "record_id").groupBy("training_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("completed").alias("c"),
        F.count_if("in_progress").alias("i"),
        F.count_if("not_started").alias("s"),
    )
    programs = bounded_broadcast(hr.training_programs.select("training_id", "title"))
    g = programs.join(per_program, "training_id", "left").groupBy("title").agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(a) for k, a in
          (("n", "enrollments"), ("c", "completed"), ("i", "in_progress"), ("s", "not_started"))]
    )
    return g.withColumn("completion_pct", pct2(F.col("completed"), F.col("enrollments"))).orderBy("title")


TRAINING_COMPLETION_BY_PROGRAM_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM employee_training),
g AS (SELECT p.title, count(t.record_id) AS enrollments,
             count(CASE WHEN t.completion_status = 'Completed' THEN 1 END) AS completed,
             count(CASE WHEN t.completion_status = 'In Progress' THEN 1 END) AS in_progress,
             count(CASE WHEN t.completion_status = 'Not Started' THEN 1 END) AS not_started
      FROM training_programs p LEFT JOIN t ON t.training_id = p.training_id GROUP BY p.title)
SELECT title, enrollments, completed, in_progress, not_started,
       {_sql_pct2('completed', 'enrollments')} AS completion_pct
FROM g ORDER BY title
"""


def reviewer_load(hr: HR) -> DataFrame:
    """Reviews written per non-null reviewer per calendar quarter of review_date."""
    r = dedupe(hr.performance_reviews, "review_id").where(F.col("reviewer_id").isNotNull())
    return (
        r.groupBy(
            "reviewer_id",
            F.year("review_date").alias("year"),
            F.quarter("review_date").alias("quarter"),
        )
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.col("reviews").desc(), "reviewer_id", "year", "quarter")
    )


REVIEWER_LOAD_SQL = """
SELECT reviewer_id, CAST(year(review_date) AS INTEGER) AS year,
       CAST(quarter(review_date) AS INTEGER) AS quarter, count(*) AS reviews
FROM (SELECT DISTINCT * FROM performance_reviews) WHERE reviewer_id IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY reviews DESC, reviewer_id, year, quarter
"""


def survey_participation_by_wave(hr: HR) -> DataFrame:
    """Per survey wave: responses, distinct responding staff (employees with a
    known department), and their share of all such staff.

    Responses are reduced to distinct (wave, employee) pairs before they meet
    the staff table, so a heavily answering employee is reduced map-side; the
    staff count is a scalar subquery.
    """
    staff = hr.employees.select("employee_id", "department_id").join(
        bounded_broadcast(hr.departments.select("department_id")), "department_id"
    ).select("employee_id")
    headcount = staff.agg(F.count(F.lit(1))).scalar()
    resp = dedupe(hr.survey_responses, "response_id").select("response_id", "survey_id", "employee_id")
    responses = resp.groupBy("survey_id").agg(F.count(F.lit(1)).alias("responses"))
    respondents = (
        resp.select("survey_id", "employee_id")
        .distinct()
        .join(staff, "employee_id")
        .groupBy("survey_id")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    waves = bounded_broadcast(hr.surveys.select("survey_id", "survey_type", "quarter", "year"))
    return (
        waves.join(responses, "survey_id", "left")
        .join(respondents, "survey_id", "left")
        .select(
            "survey_id", "survey_type", "quarter", "year",
            F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
            F.coalesce(F.col("respondents"), F.lit(0)).cast("long").alias("respondents"),
        )
        .withColumn("participation_pct", pct2(F.col("respondents"), headcount))
        .orderBy("survey_id")
    )


SURVEY_PARTICIPATION_BY_WAVE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses),
staff AS (SELECT e.employee_id FROM employees e JOIN departments d ON d.department_id = e.department_id),
h AS (SELECT count(*) AS headcount FROM staff),
g AS (SELECT s.survey_id, s.survey_type, s.quarter, s.year,
             (SELECT count(*) FROM r WHERE r.survey_id = s.survey_id) AS responses,
             (SELECT count(DISTINCT r.employee_id) FROM r JOIN staff USING (employee_id)
              WHERE r.survey_id = s.survey_id) AS respondents
      FROM surveys s)
SELECT g.*, {_sql_pct2('respondents', 'h.headcount')} AS participation_pct
FROM g, h ORDER BY survey_id
"""


def benefit_enrollment_trend(hr: HR) -> DataFrame:
    """Benefit enrolments per month of enrollment_date and benefit name, with
    those whose status is exactly 'Active' and exactly 'Cancelled'."""
    enrolled = hr.employee_benefits.select(
        "record_id",
        "benefit_id",
        F.trunc("enrollment_date", "month").alias("month"),
        (F.col("status") == "Active").alias("active"),
        (F.col("status") == "Cancelled").alias("cancelled"),
    )
    per = dedupe(enrolled, "record_id").groupBy("month", "benefit_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("active").alias("a"), F.count_if("cancelled").alias("c")
    )
    names = bounded_broadcast(hr.benefits.select("benefit_id", "benefit_name"))
    return (
        per.join(names, "benefit_id")
        .groupBy("month", "benefit_name")
        .agg(
            F.sum("n").cast("long").alias("enrollments"),
            F.sum("a").cast("long").alias("active"),
            F.sum("c").cast("long").alias("cancelled"),
        )
        .orderBy("month", "benefit_name")
    )


BENEFIT_ENROLLMENT_TREND_SQL = """
SELECT CAST(date_trunc('month', x.enrollment_date) AS DATE) AS month, b.benefit_name,
       count(*) AS enrollments, count(CASE WHEN x.status = 'Active' THEN 1 END) AS active,
       count(CASE WHEN x.status = 'Cancelled' THEN 1 END) AS cancelled
FROM (SELECT DISTINCT * FROM employee_benefits) x JOIN benefits b ON b.benefit_id = x.benefit_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def engagement_change(hr: HR) -> DataFrame:
    """Each employee's first and latest engagement score and the change between
    them, over responses with a score (first: earliest date, then smallest id;
    latest: latest date, then largest id).

    Both ends are plain min/max aggregates of (date, id, score) structs, so an
    employee with very many responses reduces map-side like any other.
    """
    r = hr.survey_responses.select("response_id", "employee_id", "response_date", "engagement_score").where(
        F.col("employee_id").isNotNull() & F.col("engagement_score").isNotNull()
    )
    ends = dedupe(r, "response_id").groupBy("employee_id").agg(
        F.min(F.struct("response_date", "response_id", "engagement_score")).alias("first"),
        F.max(F.struct("response_date", "response_id", "engagement_score")).alias("last"),
        F.count(F.lit(1)).alias("responses"),
    )
    return (
        ends.join(hr.employees.select("employee_id"), "employee_id")
        .select(
            "employee_id",
            F.col("first.response_date").alias("first_date"),
            F.col("first.engagement_score").alias("first_engagement"),
            F.col("last.response_date").alias("latest_date"),
            F.col("last.engagement_score").alias("latest_engagement"),
            (F.col("last.engagement_score") - F.col("first.engagement_score")).alias("change"),
            "responses",
        )
    )


ENGAGEMENT_CHANGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM survey_responses
           WHERE employee_id IS NOT NULL AND engagement_score IS NOT NULL
             AND employee_id IN (SELECT employee_id FROM employees)),
o AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY response_date, response_id) AS a,
             row_number() OVER (PARTITION BY employee_id ORDER BY response_date DESC, response_id DESC) AS z,
             count(*) OVER (PARTITION BY employee_id) AS n
      FROM r)
SELECT f.employee_id, f.response_date AS first_date, f.engagement_score AS first_engagement,
       l.response_date AS latest_date, l.engagement_score AS latest_engagement,
       l.engagement_score - f.engagement_score AS change, f.n AS responses
FROM o f JOIN o l ON l.employee_id = f.employee_id AND l.z = 1
WHERE f.a = 1
"""


def leaver_profile(features: DataFrame) -> DataFrame:
    """Leavers (attrition exactly 'Yes') against everyone else per department:
    headcount and unrounded mean tenure, income, latest review score and
    enrolment count, each over its non-null values."""
    leaver = F.coalesce(F.col("attrition") == "Yes", F.lit(False))
    return (
        features.where(F.col("department_name").isNotNull())
        .groupBy("department_name", leaver.alias("leaver"))
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.avg("years_at_company").alias("avg_tenure"),
            F.avg("monthly_income").alias("avg_income"),
            F.avg("latest_perf_score").alias("avg_latest_score"),
            F.avg("trainings_count").alias("avg_trainings"),
        )
        .orderBy("department_name", "leaver")
    )


def manager_span(hr: HR, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Span of review per reviewer in the calendar quarter of ``as_of``: the
    distinct employees they reviewed, beside their own department and its
    headcount (NULL when the reviewer has no known department).

    Reviews are reduced to distinct (reviewer, employee) pairs first, so a
    reviewer with very many reviews reduces map-side before any join.
    """
    d = dt.date.fromisoformat(as_of)
    start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    in_cycle = hr.performance_reviews.where(
        F.col("reviewer_id").isNotNull()
        & (F.col("review_date") >= F.lit(start))
        & (F.col("review_date") < F.add_months(F.lit(start), 3))
    )
    spans = (
        in_cycle.select("reviewer_id", "employee_id")
        .distinct()
        .groupBy("reviewer_id")
        .agg(F.count("employee_id").alias("reviewees"))
    )
    depts = bounded_broadcast(hr.departments.select("department_id", "department_name"))
    staff = hr.employees.select("employee_id", "department_id").join(depts, "department_id")
    sizes = staff.groupBy("department_name").agg(F.count(F.lit(1)).alias("department_headcount"))
    home = staff.select(F.col("employee_id").alias("reviewer_id"), "department_name")
    return (
        spans.join(home, "reviewer_id", "left")
        .join(bounded_broadcast(sizes), "department_name", "left")
        .select(
            "reviewer_id",
            F.col("reviewees").cast("long"),
            "department_name",
            F.col("department_headcount").cast("long"),
        )
        .orderBy(F.col("reviewees").desc(), "reviewer_id")
    )


MANAGER_SPAN_SQL = """
WITH c AS (SELECT DISTINCT reviewer_id, employee_id FROM performance_reviews
           WHERE reviewer_id IS NOT NULL AND review_date >= DATE '2026-10-01'
             AND review_date < DATE '2027-01-01'),
s AS (SELECT reviewer_id, count(employee_id) AS reviewees FROM c GROUP BY reviewer_id),
staff AS (SELECT e.employee_id, d.department_name FROM employees e
          JOIN departments d ON d.department_id = e.department_id),
sizes AS (SELECT department_name, count(*) AS department_headcount FROM staff GROUP BY 1)
SELECT s.reviewer_id, s.reviewees, h.department_name, z.department_headcount
FROM s LEFT JOIN staff h ON h.employee_id = s.reviewer_id
LEFT JOIN sizes z ON z.department_name = h.department_name
ORDER BY s.reviewees DESC, s.reviewer_id
"""
