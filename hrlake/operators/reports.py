"""Business questions over the ten HR tables.

Every report follows the same plan shape, chosen for very large fact tables:

* fact rows are deduplicated by their id with only the needed columns, since
  rows sharing an id are copies;
* facts are reduced to one row per employee *before* they meet the
  employees table, with map-side partial aggregation, so an employee holding
  a large share of the rows (such as the anonymous survey respondent) never
  lands whole in one task;
* the small lookups (departments, roles, programs, benefits) are broadcast
  only after their row count is checked;
* ranks and orderings over the per-department results touch one row per
  department, never the fact rows.

Each report has a DuckDB SQL statement beside it that states the same result
over the same tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.exprs import dedupe, full_name, latest, mean2, pct2
from hrlake.model import DEFAULT_AS_OF
from hrlake.operators.joins import LOOKUP_MAX_ROWS, bounded_broadcast
from hrlake.sources.tables import HR


def _sql_mean2(total: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST((200 * {total} + {n}) // (2 * {n}) AS DECIMAL(18,0))"
        f" / 100 AS DECIMAL(4,2)) END"
    )


def _sql_pct2(part: str, whole: str) -> str:
    return (
        f"CASE WHEN {whole} > 0 THEN CAST(CAST((20000 * {part} + {whole}) // (2 * {whole}) AS "
        f"DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) END"
    )


def _departments(hr: HR) -> DataFrame:
    return bounded_broadcast(hr.departments.select("department_id", "department_name"))


def _job_roles(hr: HR) -> DataFrame:
    return bounded_broadcast(hr.job_roles.select("job_id", "job_title"))


def _staff_in_departments(hr: HR, *cols: str) -> DataFrame:
    """Employees with a known department, as (employee_id, department_name, cols...)."""
    emp = hr.employees.select("employee_id", "department_id", *cols)
    return emp.join(_departments(hr), "department_id").drop("department_id")


def _responses_per_employee(hr: HR) -> DataFrame:
    """Deduplicated responses reduced to one row per employee_id."""
    r = dedupe(hr.survey_responses, "response_id")
    return r.groupBy("employee_id").agg(
        F.sum("engagement_score").alias("eng_sum"),
        F.count("engagement_score").alias("eng_n"),
        F.sum("satisfaction_score").alias("sat_sum"),
        F.count("satisfaction_score").alias("sat_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def _reviews_per_employee(hr: HR) -> DataFrame:
    r = dedupe(hr.performance_reviews, "review_id")
    return r.groupBy("employee_id").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )


# ---------------------------------------------------------------- latest review


def latest_review(hr: HR) -> DataFrame:
    """Each employee's reviews on their latest review date, with department.

    Same-day ties all stay. ``rank() = 1`` lets Spark keep only each
    partition's top-dated rows per employee before the shuffle, so an employee
    with very many reviews sends only its latest-dated ones across.
    """
    r = hr.performance_reviews.select("review_id", "employee_id", "review_date", "score")
    w = Window.partitionBy("employee_id").orderBy(F.col("review_date").desc())
    top = r.withColumn("_rk", F.rank().over(w)).where("_rk = 1").drop("_rk")
    # Copies of a review share its employee, so deduplicating on (employee,
    # review) reuses the window's partitioning instead of shuffling again.
    top = top.dropDuplicates(["employee_id", "review_id"])
    staff = _staff_in_departments(hr, "first_name", "last_name").select(
        "employee_id", full_name().alias("full_name"), "department_name"
    )
    return (
        top.join(staff, "employee_id")
        .select("employee_id", "full_name", "department_name", "review_date", "score")
        .orderBy("department_name", "full_name")
    )


LATEST_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT review_id, employee_id, review_date, score FROM performance_reviews),
m AS (SELECT employee_id, max(review_date) AS d FROM r GROUP BY employee_id)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, d.department_name,
       r.review_date, r.score
FROM r JOIN m ON r.employee_id = m.employee_id AND r.review_date = m.d
JOIN employees e ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = e.department_id
ORDER BY department_name, full_name
"""


# ------------------------------------------------------ engagement by department


def department_engagement_rank(hr: HR) -> DataFrame:
    """Departments ranked by rounded mean engagement, highest first, NULL first."""
    per_emp = _responses_per_employee(hr)
    staff = _staff_in_departments(hr)
    per_dept = per_emp.join(staff, "employee_id").groupBy("department_name").agg(
        F.sum("eng_sum").alias("s"), F.sum("eng_n").alias("n")
    )
    ranked = per_dept.select(
        "department_name", mean2(F.col("s"), F.col("n")).alias("avg_engagement")
    )
    # One row per department: a single-partition rank over them is small.
    w = Window.orderBy(F.col("avg_engagement").desc_nulls_first())
    return ranked.withColumn("engagement_rank", F.rank().over(w).cast("long")).orderBy(
        "engagement_rank", "department_name"
    )


DEPARTMENT_ENGAGEMENT_RANK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses),
g AS (
  SELECT d.department_name, {_sql_mean2('sum(r.engagement_score)', 'count(r.engagement_score)')}
         AS avg_engagement
  FROM r JOIN employees e ON e.employee_id = r.employee_id
  JOIN departments d ON d.department_id = e.department_id
  GROUP BY d.department_name)
SELECT department_name, avg_engagement,
       CAST(rank() OVER (ORDER BY avg_engagement DESC NULLS FIRST) AS BIGINT) AS engagement_rank
FROM g ORDER BY engagement_rank, department_name
"""


def engagement_by_tenure(hr: HR) -> DataFrame:
    """Rounded mean engagement and response count per job title and tenure band."""
    per_emp = _responses_per_employee(hr)
    emp = hr.employees.select("employee_id", "job_id", "years_at_company")
    band = (
        F.when(F.col("years_at_company") < 2, "0-1")
        .when(F.col("years_at_company") < 5, "2-4")
        .otherwise("5+")
    )
    joined = per_emp.join(emp, "employee_id").join(_job_roles(hr), "job_id")
    return (
        joined.groupBy("job_title", band.alias("tenure_band"))
        .agg(F.sum("eng_sum").alias("s"), F.sum("eng_n").alias("n"), F.sum("rows").alias("responses"))
        .select(
            "job_title",
            "tenure_band",
            mean2(F.col("s"), F.col("n")).alias("avg_engagement"),
            F.col("responses").cast("long"),
        )
        .orderBy("job_title", "tenure_band")
    )


ENGAGEMENT_BY_TENURE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses)
SELECT j.job_title,
       CASE WHEN e.years_at_company < 2 THEN '0-1' WHEN e.years_at_company < 5 THEN '2-4'
            ELSE '5+' END AS tenure_band,
       {_sql_mean2('sum(r.engagement_score)', 'count(r.engagement_score)')} AS avg_engagement,
       count(*) AS responses
FROM r JOIN employees e ON e.employee_id = r.employee_id
JOIN job_roles j ON j.job_id = e.job_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def below_department_average(hr: HR) -> DataFrame:
    """Reviews scoring strictly below their department's unrounded mean score.

    Departments count by id, so two of one name keep their own means. The
    mean comes from per-employee partial sums, so the reviews are scanned for
    it without being joined; the comparison ``score * n < total`` is exact
    integer arithmetic.
    """
    staff = hr.employees.select("employee_id", "department_id", full_name().alias("full_name")).join(
        _departments(hr), "department_id"
    )
    dept_tot = (
        _reviews_per_employee(hr)
        .join(staff.select("employee_id", "department_id"), "employee_id")
        .groupBy("department_id")
        .agg(F.sum("score_sum").alias("total"), F.sum("score_n").alias("n"))
    )
    reviews = dedupe(hr.performance_reviews, "review_id").select("employee_id", "score")
    scored = reviews.where(F.col("score").isNotNull()).join(staff, "employee_id")
    # There are no more means than departments, so their number is checked, not the means'.
    small = hr.departments.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS
    means = F.broadcast(dept_tot) if small else dept_tot
    return scored.join(means, "department_id").where(
        F.col("score").cast("long") * F.col("n") < F.col("total")
    ).select("employee_id", "full_name", "department_name", "score")


BELOW_DEPARTMENT_AVERAGE_SQL = """
WITH r AS (SELECT DISTINCT review_id, employee_id, score FROM performance_reviews),
j AS (SELECT r.*, e.first_name, e.last_name, d.department_id, d.department_name
      FROM r JOIN employees e ON e.employee_id = r.employee_id
      JOIN departments d ON d.department_id = e.department_id),
m AS (SELECT department_id, sum(score) AS total, count(score) AS n FROM j GROUP BY department_id)
SELECT j.employee_id, j.first_name || ' ' || j.last_name AS full_name, j.department_name, j.score
FROM j JOIN m ON m.department_id = j.department_id
WHERE j.score * m.n < m.total
"""


def responders_without_review(hr: HR) -> DataFrame:
    """Distinct responding employee ids that never appear in reviews (NULL = NULL)."""
    # Reduced to distinct ids in every task first, so a frequent one meets itself once.
    responders = hr.survey_responses.select("employee_id").distinct()
    reviewed = hr.performance_reviews.select("employee_id").distinct()
    return responders.subtract(reviewed)


RESPONDERS_WITHOUT_REVIEW_SQL = """
SELECT employee_id FROM survey_responses
EXCEPT
SELECT employee_id FROM performance_reviews
"""


def running_engagement(hr: HR) -> DataFrame:
    """Each employee's running mean engagement, response by response."""
    from hrlake.operators.scan import running_totals

    r = hr.survey_responses.select("response_id", "employee_id", "response_date", "engagement_score")
    r = r.join(hr.employees.select("employee_id"), "employee_id", "left_semi")
    run = running_totals(
        r,
        key="employee_id",
        order=["response_date", "response_id"],
        values={"engagement_score": "eng"},
        copies=True,
    )
    return run.select(
        "employee_id",
        "response_date",
        "engagement_score",
        mean2(F.col("eng_sum"), F.col("eng_n")).alias("running_avg_engagement"),
        "response_id",
    ).orderBy("employee_id", "response_date", "response_id").drop("response_id")


RUNNING_ENGAGEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses WHERE employee_id IN (SELECT employee_id FROM employees)),
w AS (
  SELECT employee_id, response_date, response_id, engagement_score,
         sum(engagement_score) OVER win AS s, count(engagement_score) OVER win AS n
  FROM r
  WINDOW win AS (PARTITION BY employee_id ORDER BY response_date, response_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT employee_id, response_date, engagement_score, {_sql_mean2('s', 'n')} AS running_avg_engagement
FROM w ORDER BY employee_id, response_date, response_id
"""


def training_vs_performance(hr: HR) -> DataFrame:
    """Enrolment count beside rounded mean review score, per enrolled employee id."""
    t = dedupe(hr.employee_training, "record_id").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("trainings")
    )
    s = _reviews_per_employee(hr).where(F.col("employee_id").isNotNull())
    return (
        t.join(s, "employee_id", "left")
        .select(
            "employee_id",
            "trainings",
            mean2(F.col("score_sum"), F.col("score_n")).alias("avg_score"),
        )
        .orderBy(
            F.col("trainings").desc(),
            F.col("avg_score").desc_nulls_first(),
            F.col("employee_id").asc_nulls_last(),
        )
    )


TRAINING_VS_PERFORMANCE_SQL = f"""
WITH t AS (SELECT employee_id, count(*) AS trainings
           FROM (SELECT DISTINCT * FROM employee_training) GROUP BY employee_id),
s AS (SELECT employee_id, sum(score) AS ss, count(score) AS sn
      FROM (SELECT DISTINCT * FROM performance_reviews) GROUP BY employee_id)
SELECT t.employee_id, t.trainings, {_sql_mean2('s.ss', 's.sn')} AS avg_score
FROM t LEFT JOIN s ON s.employee_id = t.employee_id
ORDER BY trainings DESC, avg_score DESC NULLS FIRST, employee_id NULLS LAST
"""


def top_training_programs(hr: HR, k: int = 5) -> DataFrame:
    """The ``k`` program titles with most enrolments, programs sharing a title pooled."""
    per_program = dedupe(hr.employee_training, "record_id").groupBy("training_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    programs = bounded_broadcast(hr.training_programs.select("training_id", "title"))
    return (
        programs.join(per_program, "training_id", "left")
        .groupBy("title")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("enrollments"))
        .orderBy(F.col("enrollments").desc(), F.col("title"))
        .limit(k)
    )


TOP_TRAINING_PROGRAMS_SQL = """
WITH t AS (SELECT DISTINCT * FROM employee_training)
SELECT p.title, CAST(count(t.record_id) AS BIGINT) AS enrollments
FROM training_programs p LEFT JOIN t ON t.training_id = p.training_id
GROUP BY p.title ORDER BY enrollments DESC, title LIMIT 5
"""


def benefit_adoption(hr: HR) -> DataFrame:
    """Total and active enrolments and active share per benefit name."""
    # Without texts, repeated rows are found by hashing instead of sorting.
    enrolled = hr.employee_benefits.select("record_id", "benefit_id", (F.col("status") == "Active").alias("active"))
    per_benefit = dedupe(enrolled, "record_id").groupBy("benefit_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("active").alias("a")
    )
    benefits = bounded_broadcast(hr.benefits.select("benefit_id", "benefit_name"))
    return (
        benefits.join(per_benefit, "benefit_id", "left")
        .groupBy("benefit_name")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_enrollments"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("active_enrollments"),
        )
        .withColumn("active_pct", pct2(F.col("active_enrollments"), F.col("total_enrollments")))
        .orderBy(F.col("total_enrollments").desc(), "benefit_name")
    )


BENEFIT_ADOPTION_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM employee_benefits),
g AS (SELECT b.benefit_name, count(x.record_id) AS total_enrollments,
             count(CASE WHEN x.status = 'Active' THEN 1 END) AS active_enrollments
      FROM benefits b LEFT JOIN x ON x.benefit_id = b.benefit_id GROUP BY b.benefit_name)
SELECT benefit_name, total_enrollments, active_enrollments,
       {_sql_pct2('active_enrollments', 'total_enrollments')} AS active_pct
FROM g ORDER BY total_enrollments DESC, benefit_name
"""


def attrition_by_department(hr: HR) -> DataFrame:
    """Leavers, headcount and attrition percentage per department."""
    staff = _staff_in_departments(hr, "attrition")
    return (
        staff.groupBy("department_name")
        .agg(
            F.count_if(F.col("attrition") == "Yes").alias("leavers"),
            F.count(F.lit(1)).alias("headcount"),
        )
        .withColumn("attrition_pct", pct2(F.col("leavers"), F.col("headcount")))
        .orderBy(F.col("attrition_pct").desc(), "department_name")
    )


ATTRITION_BY_DEPARTMENT_SQL = f"""
WITH g AS (SELECT d.department_name, count(CASE WHEN e.attrition = 'Yes' THEN 1 END) AS leavers,
                  count(*) AS headcount
           FROM employees e JOIN departments d ON d.department_id = e.department_id
           GROUP BY d.department_name)
SELECT department_name, leavers, headcount, {_sql_pct2('leavers', 'headcount')} AS attrition_pct
FROM g ORDER BY attrition_pct DESC, department_name
"""


def score_distribution(hr: HR) -> DataFrame:
    """Reviews per score, a row for NULL scores, then the overall total.

    A plain global aggregate (not ROLLUP) supplies the total, so empty input
    still yields the ('ALL', 0) row.
    """
    r = dedupe(hr.performance_reviews, "review_id").select("score")
    per_score = r.groupBy("score").agg(F.count(F.lit(1)).alias("cnt"))
    buckets = per_score.select(
        F.coalesce(F.col("score").cast("string"), F.lit("ALL")).alias("score_bucket"),
        F.col("cnt"),
        F.when(F.col("score").isNull(), 1).otherwise(0).alias("_part"),
    )
    total = per_score.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt")).select(
        F.lit("ALL").alias("score_bucket"), "cnt", F.lit(2).alias("_part")
    )
    return buckets.unionByName(total).orderBy("_part", "score_bucket").drop("_part")


SCORE_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT review_id, score FROM performance_reviews),
b AS (SELECT CASE WHEN score IS NULL THEN 'ALL' ELSE CAST(score AS VARCHAR) END AS score_bucket,
             count(*) AS cnt, CASE WHEN score IS NULL THEN 1 ELSE 0 END AS part
      FROM r GROUP BY score
      UNION ALL
      SELECT 'ALL', count(*), 2 FROM r)
SELECT score_bucket, cnt FROM b ORDER BY part, score_bucket
"""


def monthly_performance(hr: HR) -> DataFrame:
    """Rounded mean score and review count per calendar month."""
    r = dedupe(hr.performance_reviews, "review_id")
    return (
        r.groupBy(F.trunc("review_date", "month").alias("month"))
        .agg(F.sum("score").alias("s"), F.count("score").alias("n"), F.count(F.lit(1)).alias("reviews"))
        .select("month", mean2(F.col("s"), F.col("n")).alias("avg_score"), "reviews")
        .orderBy("month")
    )


MONTHLY_PERFORMANCE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM performance_reviews)
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month,
       {_sql_mean2('sum(score)', 'count(score)')} AS avg_score, count(*) AS reviews
FROM r GROUP BY 1 ORDER BY 1
"""


def reviewer_effectiveness(hr: HR) -> DataFrame:
    """Mean score each reviewer gives beside the latest score they received."""
    r = dedupe(hr.performance_reviews, "review_id")
    team = (
        r.where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    )
    received = (
        hr.performance_reviews.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(latest("review_date", "review_id", "score").alias("last"))
        .select(F.col("employee_id").alias("reviewer_id"), F.col("last.score").alias("reviewer_latest_score"))
    )
    return (
        team.join(received, "reviewer_id", "left")
        .select(
            "reviewer_id",
            "reviewer_latest_score",
            mean2(F.col("s"), F.col("n")).alias("team_avg_score"),
            (F.col("s") / F.col("n")).alias("_mean"),
        )
        .orderBy(F.col("_mean").desc_nulls_last(), "reviewer_id")
        .drop("_mean")
    )


REVIEWER_EFFECTIVENESS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM performance_reviews),
t AS (SELECT reviewer_id, sum(score) AS s, count(score) AS n FROM r
      WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id),
l AS (SELECT employee_id, score FROM (
        SELECT employee_id, score, row_number() OVER (PARTITION BY employee_id
               ORDER BY review_date DESC, review_id DESC) AS rn FROM r WHERE employee_id IS NOT NULL)
      WHERE rn = 1)
SELECT t.reviewer_id, l.score AS reviewer_latest_score, {_sql_mean2('t.s', 't.n')} AS team_avg_score
FROM t LEFT JOIN l ON l.employee_id = t.reviewer_id
ORDER BY CASE WHEN t.n > 0 THEN t.s / t.n END DESC NULLS LAST, t.reviewer_id
"""


def no_recent_training(hr: HR, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Employees (with a department) with no enrolment on or after ``as_of - days``.

    The recent enrolments are reduced to distinct employee ids before the anti
    join, so one employee with very many enrolments costs one row there.
    """
    cutoff = F.date_sub(F.lit(dt.date.fromisoformat(as_of)), int(days))
    recent = (
        hr.employee_training.where(F.col("enrollment_date") >= cutoff)
        .select("employee_id")
        .distinct()
    )
    staff = _staff_in_departments(hr, "first_name", "last_name")
    return staff.join(recent, "employee_id", "left_anti").select(
        "employee_id", full_name().alias("full_name"), "department_name"
    )


NO_RECENT_TRAINING_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, d.department_name
FROM employees e JOIN departments d ON d.department_id = e.department_id
WHERE NOT EXISTS (SELECT 1 FROM employee_training t WHERE t.employee_id = e.employee_id
                  AND t.enrollment_date >= DATE '2026-12-31' - INTERVAL 365 DAY)
"""


def department_sentiment(hr: HR) -> DataFrame:
    """Rounded mean engagement and satisfaction and response count per department."""
    per_emp = _responses_per_employee(hr)
    g = (
        per_emp.join(_staff_in_departments(hr), "employee_id")
        .groupBy("department_name")
        .agg(
            F.sum("eng_sum").alias("es"),
            F.sum("eng_n").alias("en"),
            F.sum("sat_sum").alias("ss"),
            F.sum("sat_n").alias("sn"),
            F.sum("rows").cast("long").alias("responses"),
        )
    )
    return g.select(
        "department_name",
        mean2(F.col("es"), F.col("en")).alias("avg_engagement"),
        mean2(F.col("ss"), F.col("sn")).alias("avg_satisfaction"),
        "responses",
    ).orderBy(
        F.col("avg_engagement").desc_nulls_first(),
        F.col("avg_satisfaction").desc_nulls_first(),
        "department_name",
    )


DEPARTMENT_SENTIMENT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses)
SELECT d.department_name,
       {_sql_mean2('sum(r.engagement_score)', 'count(r.engagement_score)')} AS avg_engagement,
       {_sql_mean2('sum(r.satisfaction_score)', 'count(r.satisfaction_score)')} AS avg_satisfaction,
       count(*) AS responses
FROM r JOIN employees e ON e.employee_id = r.employee_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY d.department_name
ORDER BY avg_engagement DESC NULLS FIRST, avg_satisfaction DESC NULLS FIRST, department_name
"""


def department_dashboard(hr: HR) -> DataFrame:
    """Attrition and survey sentiment side by side, one row per staffed department.

    One pass: employees left-joined to their per-employee response totals,
    then a single aggregate per department.
    """
    staff = _staff_in_departments(hr, "attrition")
    joined = staff.join(_responses_per_employee(hr), "employee_id", "left")
    g = joined.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("attrition") == "Yes").alias("leavers"),
        F.sum("eng_sum").alias("es"),
        F.sum("eng_n").alias("en"),
        F.sum("sat_sum").alias("ss"),
        F.sum("sat_n").alias("sn"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("responses"),
    )
    return g.select(
        "department_name",
        "headcount",
        "leavers",
        pct2(F.col("leavers"), F.col("headcount")).alias("attrition_pct"),
        mean2(F.col("es"), F.col("en")).alias("avg_engagement"),
        mean2(F.col("ss"), F.col("sn")).alias("avg_satisfaction"),
        "responses",
    ).orderBy(F.col("attrition_pct").desc(), "department_name")


DEPARTMENT_DASHBOARD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survey_responses),
a AS (SELECT d.department_name, count(*) AS headcount,
             count(CASE WHEN e.attrition = 'Yes' THEN 1 END) AS leavers
      FROM employees e JOIN departments d ON d.department_id = e.department_id
      GROUP BY d.department_name),
s AS (SELECT d.department_name, sum(r.engagement_score) AS es, count(r.engagement_score) AS en,
             sum(r.satisfaction_score) AS ss, count(r.satisfaction_score) AS sn, count(*) AS responses
      FROM r JOIN employees e ON e.employee_id = r.employee_id
      JOIN departments d ON d.department_id = e.department_id GROUP BY d.department_name)
SELECT a.department_name, a.headcount, a.leavers, {_sql_pct2('a.leavers', 'a.headcount')} AS attrition_pct,
       {_sql_mean2('s.es', 's.en')} AS avg_engagement, {_sql_mean2('s.ss', 's.sn')} AS avg_satisfaction,
       coalesce(s.responses, 0) AS responses
FROM a LEFT JOIN s ON s.department_name = a.department_name
ORDER BY attrition_pct DESC, a.department_name
"""
