"""Staff beside comparable colleagues: training they lack, and equal pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.model import DEFAULT_AS_OF
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.reports import NO_RECENT_TRAINING_SQL, no_recent_training
from hrlake.sources.tables import HR

#: Share of the women's spread that tenure must leave unexplained for a pay gap to be told from it.
DETERMINED = 1e-10


def recommend_training(hr: HR, as_of: str = DEFAULT_AS_OF, days: int = 365, k: int = 3) -> DataFrame:
    """For each employee without an enrolment in the last ``days``, the ``k`` titles
    not yet taken that most colleagues of the same role took.

    Equal titles of different programs are one. Employees without a role are
    colleagues of each other. Ties go by title. A role's titles are ranked once,
    and each employee skips those already taken.
    """
    programs = bounded_broadcast(hr.training_programs.select("training_id", "title"))
    taken = hr.employee_training.join(programs, "training_id").select("employee_id", "title").distinct()
    staff = hr.employees.select("employee_id", "job_id")
    peers = taken.join(staff, "employee_id").groupBy("job_id", "title").agg(F.count(F.lit(1)).alias("peers"))
    # Both lists are at most as long as the catalogue of titles.
    ranked = peers.groupBy(F.col("job_id").alias("role")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("peers")).alias("fewer"), "title"))).alias("titles")
    )
    idle = no_recent_training(hr, as_of, days).select("employee_id")
    own = taken.join(idle, "employee_id", "left_semi").groupBy("employee_id").agg(F.collect_set("title").alias("own"))
    people = idle.join(staff, "employee_id").join(own, "employee_id", "left")
    new = F.filter("titles", lambda t: ~F.coalesce(F.array_contains("own", t["title"]), F.lit(False)))
    return (
        people.join(bounded_broadcast(ranked), F.col("job_id").eqNullSafe(F.col("role")))
        .select("employee_id", F.posexplode(F.slice(new, 1, k)).alias("place", "t"))
        .select(
            "employee_id",
            (F.col("place") + 1).cast("long").alias("rank"),
            F.col("t.title").alias("title"),
            (-F.col("t.fewer")).alias("peers"),
        )
    )


RECOMMEND_TRAINING_SQL = f"""
WITH idle AS ({NO_RECENT_TRAINING_SQL}),
taken AS (SELECT DISTINCT t.employee_id, p.title FROM employee_training t JOIN training_programs p USING (training_id)),
peers AS (SELECT e.job_id, t.title, count(*) AS peers FROM taken t JOIN employees e USING (employee_id) GROUP BY ALL),
ranked AS (
  SELECT e.employee_id, p.title, p.peers,
         row_number() OVER (PARTITION BY e.employee_id ORDER BY p.peers DESC, p.title) AS rank
  FROM employees e JOIN peers p ON p.job_id IS NOT DISTINCT FROM e.job_id
  WHERE e.employee_id IN (SELECT employee_id FROM idle)
    AND NOT EXISTS (SELECT 1 FROM taken t WHERE t.employee_id = e.employee_id AND t.title = p.title))
SELECT employee_id, rank, title, peers FROM ranked WHERE rank <= 3
"""


def pay_equity(hr: HR) -> DataFrame:
    """Women's pay over men's per department: the ratio of the means, and the ratio
    at equal role, level and tenure.

    The second comes from a least-squares fit of log pay on tenure and gender
    with a constant for each role and level. Taking the means of each role and
    level off first leaves a few sums per department, so one aggregate does.
    It is NULL where the data don't tell gender from tenure, role and level.
    """
    gender = F.lower("gender")
    staff = (
        hr.employees.where(gender.isin("female", "male") & (F.col("monthly_income") > 0) & F.col("years_at_company").isNotNull())
        .join(bounded_broadcast(hr.departments), "department_id")
        .select(
            "department_name",
            "job_id",
            "job_level",
            F.col("monthly_income").alias("income"),
            (gender == "female").cast("double").alias("w"),
            F.col("years_at_company").cast("double").alias("x"),
            F.log("monthly_income").alias("y"),
        )
    )
    woman = F.col("w") == 1
    alike = staff.groupBy("department_name", "job_id", "job_level").agg(
        F.count_if(woman).alias("women"),
        F.count_if(~woman).alias("men"),
        F.sum(F.when(woman, F.col("income"))).alias("women_pay"),
        F.sum(F.when(~woman, F.col("income"))).alias("men_pay"),
        F.regr_sxx("y", "x").alias("xx"),
        F.regr_sxx("y", "w").alias("ww"),
        F.regr_sxy("w", "x").alias("xw"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxy("y", "w").alias("wy"),
    )
    sums = alike.groupBy("department_name").agg(*[F.sum(c).alias(c) for c in alike.columns[3:]])
    slope = F.when(F.col("xx") > 0, F.col("xw") / F.col("xx")).otherwise(0.0)
    left = F.col("ww") - slope * F.col("xw")
    gap = (F.col("wy") - slope * F.col("xy")) / left
    return sums.select(
        "department_name",
        "women",
        "men",
        ((F.col("women_pay") / F.col("women")) / (F.col("men_pay") / F.col("men"))).alias("pay_ratio"),
        F.when(left > DETERMINED * F.col("ww"), F.exp(gap)).alias("adjusted_ratio"),
    )
