"""Jobs that build the normalised HR tables from the staff extract.

They turn the extract into lookups and employees, then generate the facts the
extract lacks: a survey wave and its responses, baseline and historical
reviews with reviewers, training and benefit enrolments, and real-looking
names. Every generated value comes from ``draw`` — a hash of the seed, a
per-column salt and the row's keys — so a build is reproducible for a given
seed and ``as_of`` whatever the partitioning, and a retried task writes the
same rows.

Row generation is per-row array work (``array_repeat``/``posexplode``,
``sequence``, ``sort_array``), which needs no shuffle. Surrogate keys come from
``dense_number`` rather than a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.functions.exprs import draw, pick
from hrlake.model import DEFAULT_AS_OF, SCHEMAS
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.numbering import dense_number
from hrlake.session import copy_location
from hrlake.sources.snapshot import write_table

DEFAULT_SEED = 42


def _date(as_of: str) -> dt.date:
    return dt.date.fromisoformat(as_of)


def _quarter(d: dt.date) -> int:
    return (d.month - 1) // 3 + 1


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def _known(valid: DataFrame, employees: DataFrame) -> DataFrame:
    """Valid extract rows whose EmployeeNumber is an employee."""
    ids = employees.select(F.col("employee_id").alias("EmployeeNumber"))
    return valid.join(ids, "EmployeeNumber", "left_semi")


# ------------------------------------------------------------------- lookups


def _distinct_texts(raw: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct texts of ``column``, stored so that the extract is read only once."""
    texts = raw.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    return write_table(texts, copy_location(raw.sparkSession, name))


def build_departments(raw: DataFrame) -> DataFrame:
    """Distinct non-null Department texts, exactly as given, numbered in
    code-point order."""
    return dense_number(_distinct_texts(raw, "Department", "department_name"), ["department_name"], "department_id", small=True).select(
        "department_id", "department_name"
    )


def build_job_roles(raw: DataFrame) -> DataFrame:
    """Distinct non-null JobRole texts, exactly as given, numbered in code-point order."""
    titles = _distinct_texts(raw, "JobRole", "job_title")
    return dense_number(titles, ["job_title"], "job_id", small=True).select("job_id", "job_title")


# Seed rows of the two small catalogues a fresh database starts with.
# Training programs: (title, topic, duration_hours).
SEED_TRAINING_PROGRAMS = [
    ("Leadership Skills", "Leadership", 16),
    ("Technical Certification", "Technical", 40),
    ("Time Management", "Productivity", 8),
]
# Benefits: (benefit_name, benefit_type, description).
SEED_BENEFITS = [
    ("Health Insurance", "Health", "Medical coverage."),
    ("Dental & Vision", "Health", "Dental and vision coverage."),
    ("Retirement Plan (401k)", "Financial", "401(k) with company match."),
    ("Commuter Stipend", "Transportation", "Transit/parking stipend."),
    ("Gym Membership", "Wellness", "Subsidized gym access."),
]


def seed_training_programs(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *r) for i, r in enumerate(SEED_TRAINING_PROGRAMS)]
    return spark.createDataFrame(rows, SCHEMAS["training_programs"])


def seed_benefits(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *r) for i, r in enumerate(SEED_BENEFITS)]
    return spark.createDataFrame(rows, SCHEMAS["benefits"])


def seed_lookups(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The seed training programs and benefits of a fresh database."""
    return seed_training_programs(spark), seed_benefits(spark)


# ----------------------------------------------------------------- employees


def build_employees(valid: DataFrame, departments: DataFrame, job_roles: DataFrame) -> DataFrame:
    """One employee per valid extract row with placeholder names; department and
    role names resolve to ids by exact text, unmatched ones stay NULL."""
    depts = bounded_broadcast(
        departments.select(F.col("department_name").alias("Department"), "department_id")
    )
    roles = bounded_broadcast(job_roles.select(F.col("job_title").alias("JobRole"), "job_id"))
    num = F.col("EmployeeNumber").cast("string")
    out = (
        valid.join(depts, "Department", "left")
        .join(roles, "JobRole", "left")
        .select(
            F.col("EmployeeNumber").alias("employee_id"),
            F.concat(F.lit("First"), num).alias("first_name"),
            F.concat(F.lit("Last"), num).alias("last_name"),
            F.concat(F.lit("employee"), num, F.lit("@example.com")).alias("email"),
            F.col("Gender").alias("gender"),
            F.col("MaritalStatus").alias("marital_status"),
            "department_id",
            "job_id",
            F.col("JobLevel").alias("job_level"),
            F.col("EducationField").alias("education_field"),
            F.col("Education").alias("education"),
            F.col("YearsAtCompany").alias("years_at_company"),
            F.col("MonthlyIncome").alias("monthly_income"),
            F.col("Attrition").alias("attrition"),
        )
    )
    return _conform(out, "employees")


# -------------------------------------------------------------------- surveys


def open_survey(surveys: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All surveys plus the current quarter's 'Engagement' wave when it is missing.

    The new id is one more than the largest; a global aggregate always yields
    one row, so an empty table gets id 1, and a rerun adds nothing.
    """
    d = _date(as_of)
    q, y = _quarter(d), d.year
    same = (F.col("survey_type") == "Engagement") & (F.col("quarter") == q) & (F.col("year") == y)
    add = (
        surveys.agg(
            (F.coalesce(F.max("survey_id"), F.lit(0)) + 1).alias("survey_id"),
            F.count_if(same).alias("_hits"),
        )
        .where(F.col("_hits") == 0)
        .select(
            F.col("survey_id").cast("long"),
            F.lit("Engagement").alias("survey_type"),
            F.lit(q).cast("int").alias("quarter"),
            F.lit(y).cast("int").alias("year"),
        )
    )
    return _conform(surveys, "surveys").unionByName(add)


def build_survey_responses(
    valid: DataFrame,
    employees: DataFrame,
    surveys: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One response per known valid extract row to the current Engagement wave,
    dated 0 to 179 days before ``as_of``; none when the wave is missing."""
    d = _date(as_of)
    wave = (
        surveys.where(
            (F.col("survey_type") == "Engagement")
            & (F.col("quarter") == _quarter(d))
            & (F.col("year") == d.year)
        )
        .agg(F.min("survey_id"))
        .scalar()
    )
    rows = _known(valid, employees).select(
        F.col("EmployeeNumber").alias("employee_id"),
        wave.alias("survey_id"),
        F.col("EnvironmentSatisfaction").alias("engagement_score"),
        F.col("JobSatisfaction").alias("satisfaction_score"),
        F.date_sub(F.lit(d), pick(seed, "response_date", 180, "EmployeeNumber").cast("int")).alias(
            "response_date"
        ),
    ).where(F.col("survey_id").isNotNull())
    return _conform(dense_number(rows, ["employee_id"], "response_id"), "survey_responses")


# ------------------------------------------------------------------ reviewers


def department_positions(employees: DataFrame) -> DataFrame:
    """The position ``_pos`` of each employee in its department, by job_level
    descending (NULL last), then id; with the number of colleagues on strictly
    higher levels, ``_s``, and of all in the department, ``_n``."""
    staffed = employees.select("employee_id", "department_id", "job_level").where(F.col("department_id").isNotNull())
    order = [F.col("department_id"), F.col("job_level").desc_nulls_last(), F.col("employee_id")]
    numbered = dense_number(staffed, order, "_g")
    dept = numbered.groupBy("department_id").agg(
        F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("_n")
    )
    levels = numbered.where(F.col("job_level").isNotNull()).groupBy("department_id", "job_level").agg(
        F.count(F.lit(1)).alias("_c")
    )
    # One row per (department, level): the running count of higher levels is small.
    higher = Window.partitionBy("department_id").orderBy(F.col("job_level").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seniors = levels.select(
        "department_id", "job_level", F.coalesce(F.sum("_c").over(higher), F.lit(0)).alias("_s")
    )
    return (
        numbered.join(bounded_broadcast(dept), "department_id")
        .join(bounded_broadcast(seniors), ["department_id", "job_level"], "left")
        .select(
            "employee_id",
            "department_id",
            (F.col("_g") - F.col("_g0") + 1).alias("_pos"),
            "_n",
            F.coalesce(F.col("_s"), F.lit(0)).alias("_s"),
        )
    )


def assign_reviewers(
    employees: DataFrame,
    allow_self: bool = True,
    seed: int = DEFAULT_SEED,
    positions: DataFrame | None = None,
) -> DataFrame:
    """A reviewer per employee: a random strictly more senior colleague in the
    same department, else any colleague (itself only when ``allow_self``).

    Colleagues are numbered inside their department by ``department_positions``,
    which may be passed when it is stored. An employee's seniors are then exactly
    positions 1..s, s being the number of colleagues on strictly higher levels, so
    the pick is a position and one equi-join on (department, position) resolves it;
    no candidate pairs are ever listed.
    """
    placed = department_positions(employees) if positions is None else positions
    h = draw(seed, "reviewer_self" if allow_self else "reviewer_other", "employee_id")
    s, n, pos = F.col("_s"), F.col("_n"), F.col("_pos")
    j = 1 + F.pmod(h, n - 1)
    target = F.when(s > 0, 1 + F.pmod(h, s))
    if allow_self:
        target = target.otherwise(1 + F.pmod(h, n))
    else:
        target = target.when(n > 1, F.when(j >= pos, j + 1).otherwise(j))
    wanted = placed.select("employee_id", "department_id", target.alias("_target"))
    lookup = placed.select(
        "department_id", F.col("_pos").alias("_target"), F.col("employee_id").alias("reviewer_id")
    )
    picked = wanted.join(lookup, ["department_id", "_target"], "left").select(
        "employee_id", "reviewer_id"
    )
    unstaffed = employees.where(F.col("department_id").isNull()).select(
        "employee_id", F.lit(None).cast("long").alias("reviewer_id")
    )
    return picked.unionByName(unstaffed)


# -------------------------------------------------------------------- reviews


def build_baseline_reviews(
    valid: DataFrame,
    employees: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    positions: DataFrame | None = None,
) -> DataFrame:
    """One review per known valid extract row dated ``as_of``, scored with the
    extract's PerformanceRating, reviewed by a senior colleague."""
    d = _date(as_of)
    rows = _known(valid, employees).select(
        F.col("EmployeeNumber").alias("employee_id"), F.col("PerformanceRating").alias("score")
    )
    reviewers = assign_reviewers(employees, allow_self=True, seed=seed, positions=positions)
    out = rows.join(reviewers, "employee_id", "left").select(
        "employee_id",
        "reviewer_id",
        F.lit(d).alias("review_date"),
        F.lit(f"{d.year:04d}-Q{_quarter(d)}").alias("review_period"),
        "score",
        F.lit(None).cast("string").alias("comments"),
    )
    return _conform(dense_number(out, ["employee_id"], "review_id"), "performance_reviews")


def month_grid(employees: DataFrame, as_of: str = DEFAULT_AS_OF, months_back: int = 18) -> DataFrame:
    """Every employee crossed with the month starts from ``months_back`` months
    before ``as_of``'s month to that month, both included (a per-row
    ``sequence``, so no join)."""
    return employees.select(
        "employee_id", F.explode(_months(as_of, months_back)).alias("month_start")
    )


def _months(as_of: str, months_back: int) -> Column:
    end = F.trunc(F.lit(_date(as_of)), "month")
    return F.sequence(F.add_months(end, -int(months_back)), end, F.expr("INTERVAL 1 MONTH"))


def sample_review_months(
    employees: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    months_back: int = 18,
    seed: int = DEFAULT_SEED,
    as_written: bool = False,
) -> DataFrame:
    """2 to 4 distinct months per employee from its month grid.

    Months are shuffled per employee by sorting them on a seeded hash inside
    the row's own array, and the first k kept; k is drawn once per employee.
    With ``as_written`` k is drawn for every grid month and a month is kept
    while its shuffled position is below its own draw, which reproduces
    builds that drew k per row: 2, 3 and 4 months then occur with odds 2:5:2.
    """
    keyed = F.transform(
        _months(as_of, months_back),
        lambda m: F.struct(draw(seed, "month", F.col("employee_id"), m).alias("h"), m.alias("m")),
    )
    if as_written:
        kept = F.filter(
            F.sort_array(keyed),
            lambda x, i: i < 2 + pick(seed, "months_kept_row", 3, F.col("employee_id"), x["m"]),
        )
    else:
        k = (2 + pick(seed, "months_kept", 3, "employee_id")).cast("int")
        kept = F.slice(F.sort_array(keyed), 1, k)
    return employees.select("employee_id", F.explode(kept).alias("_k")).select(
        "employee_id", F.col("_k.m").alias("month_start")
    )


def append_review_history(
    employees: DataFrame,
    reviews: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    months_back: int = 18,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Generated reviews for sampled months in which the employee has none.

    Returns only the added rows; their ids continue after the largest existing
    review_id. Running it again on the reviews with these rows added adds
    nothing, since every sampled month then has a review.
    """
    sampled = sample_review_months(employees, as_of, months_back, seed)
    have = (
        reviews.where(F.col("employee_id").isNotNull())
        .select("employee_id", F.trunc("review_date", "month").alias("month_start"))
        .distinct()
    )
    todo = sampled.join(have, ["employee_id", "month_start"], "left_anti")
    reviewers = assign_reviewers(employees, allow_self=False, seed=seed, positions=positions)
    keys = ("employee_id", "month_start")
    rows = todo.join(reviewers, "employee_id", "left").select(
        "employee_id",
        "reviewer_id",
        F.date_add("month_start", pick(seed, "review_day", 28, *keys).cast("int")).alias("review_date"),
        F.date_format("month_start", "yyyy-MM").alias("review_period"),
        (1 + pick(seed, "review_score", 5, *keys)).cast("int").alias("score"),
        F.lit("Auto-generated review").alias("comments"),
        "month_start",
    )
    start = reviews.agg((F.coalesce(F.max("review_id"), F.lit(0)) + 1).alias("s")).scalar()
    numbered = dense_number(rows, ["employee_id", "month_start"], "review_id", start=start)
    return _conform(numbered, "performance_reviews")


# --------------------------------------------------------------- enrolments


def _numbered_catalogue(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A catalogue numbered 0..m-1 by its key, and m as a scalar."""
    idx = dense_number(df.select(key), [key], "_idx", start=0, small=True)
    return bounded_broadcast(idx), df.agg(F.count(F.lit(1))).scalar()


TRAINING_STATUSES = ["Completed", "In Progress", "Not Started"]


def expand_training(
    valid: DataFrame,
    employees: DataFrame,
    programs: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    as_written: bool = False,
) -> DataFrame:
    """max(TrainingTimesLastYear, 0) enrolments per known employee (NULL as 0),
    each with a random program, a date in the year up to ``as_of`` and a
    random status. With ``as_written`` one program is drawn for all rows,
    reproducing builds that drew it once."""
    d = _date(as_of)
    n = F.greatest(F.coalesce(F.col("TrainingTimesLastYear"), F.lit(0)), F.lit(0))
    rows = _known(valid, employees).select(
        F.col("EmployeeNumber").alias("employee_id"),
        F.posexplode(F.array_repeat(F.lit(1), n.cast("int"))).alias("ordinal", "_one"),
    )
    catalogue, m = _numbered_catalogue(programs, "training_id")
    keys = ("employee_id", "ordinal")
    statuses = F.array(*[F.lit(s) for s in TRAINING_STATUSES])
    out = rows.select(
        "employee_id",
        "ordinal",
        (pick(seed, "program", m) if as_written else pick(seed, "program", m, *keys)).alias("_idx"),
        F.date_sub(F.lit(d), pick(seed, "enrolled", 365, *keys).cast("int")).alias("enrollment_date"),
        F.element_at(statuses, (1 + pick(seed, "status", 3, *keys)).cast("int")).alias(
            "completion_status"
        ),
    ).join(catalogue, "_idx")
    numbered = dense_number(out, ["employee_id", "ordinal"], "record_id")
    return _conform(numbered, "employee_training")


def expand_benefits(
    employees: DataFrame,
    benefits: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    as_written: bool = False,
) -> DataFrame:
    """1 to 3 benefit enrolments per employee (count drawn per employee), each
    with a random benefit, a date in the four years up to ``as_of`` and status
    'Active' with probability 0.85, else 'Cancelled'. With ``as_written`` one
    benefit is drawn for all rows, reproducing builds that drew it once."""
    d = _date(as_of)
    k = (1 + pick(seed, "benefit_count", 3, "employee_id")).cast("int")
    rows = employees.select(
        "employee_id", F.posexplode(F.array_repeat(F.lit(1), k)).alias("ordinal", "_one")
    )
    catalogue, m = _numbered_catalogue(benefits, "benefit_id")
    keys = ("employee_id", "ordinal")
    out = rows.select(
        "employee_id",
        "ordinal",
        (pick(seed, "benefit", m) if as_written else pick(seed, "benefit", m, *keys)).alias("_idx"),
        F.date_sub(F.lit(d), pick(seed, "benefit_date", 1460, *keys).cast("int")).alias(
            "enrollment_date"
        ),
        F.when(pick(seed, "benefit_status", 10000, *keys) < 8500, "Active")
        .otherwise("Cancelled")
        .alias("status"),
    ).join(catalogue, "_idx")
    numbered = dense_number(out, ["employee_id", "ordinal"], "record_id")
    return _conform(numbered, "employee_benefits")


# ---------------------------------------------------------------------- names

# Default name pools: female (30), male (30) and other (20) first names and
# 40 surnames, in the order their 1-based index picks them. The female pool
# holds "Nora" twice.
FEMALE_FIRST_NAMES = [
    "Emma", "Olivia", "Sophia", "Ava", "Isabella", "Mia", "Amelia", "Harper", "Evelyn", "Abigail",
    "Ella", "Scarlett", "Chloe", "Grace", "Lily", "Victoria", "Hannah", "Zoe", "Nora", "Aria",
    "Layla", "Penelope", "Riley", "Zoey", "Nora", "Lillian", "Addison", "Aubrey", "Brooklyn", "Paisley",
]
MALE_FIRST_NAMES = [
    "Liam", "Noah", "Oliver", "Elijah", "James", "William", "Benjamin", "Lucas", "Henry", "Alexander",
    "Michael", "Daniel", "Matthew", "Jackson", "Samuel", "David", "Joseph", "Carter", "Owen", "Wyatt",
    "John", "Jack", "Luke", "Levi", "Gabriel", "Julian", "Dylan", "Isaac", "Anthony", "Andrew",
]
OTHER_FIRST_NAMES = [
    "Alex", "Taylor", "Jordan", "Casey", "Riley", "Quinn", "Morgan", "Rowan", "Reese", "Dakota",
    "Parker", "Cameron", "Avery", "Charlie", "Elliot", "Jamie", "Skyler", "Emerson", "Hayden", "Sage",
]
SURNAMES = [
    "Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez", "Martinez",
    "Hernandez", "Lopez", "Gonzalez", "Wilson", "Anderson", "Thomas", "Taylor", "Moore", "Jackson", "Martin",
    "Lee", "Perez", "Thompson", "White", "Harris", "Sanchez", "Clark", "Ramirez", "Lewis", "Robinson",
    "Walker", "Young", "Allen", "King", "Wright", "Scott", "Torres", "Nguyen", "Hill", "Flores",
]
DEFAULT_POOLS = {
    "female": FEMALE_FIRST_NAMES,
    "male": MALE_FIRST_NAMES,
    "other": OTHER_FIRST_NAMES,
    "surnames": SURNAMES,
}


def assign_names(employees: DataFrame, pools: dict[str, list[str]] | None = None) -> DataFrame:
    """Give placeholder rows (first name starting 'first' or last name starting
    'last', any case) a pooled name chosen by employee id, and rebuild their
    e-mail; every other row is returned unchanged. One projection, no shuffle."""
    pools = pools or DEFAULT_POOLS

    def from_pool(name: str) -> Column:
        arr = F.array(*[F.lit(x) for x in pools[name]])
        idx = 1 + F.pmod(F.col("employee_id") - 1, F.lit(len(pools[name])))
        return F.element_at(arr, idx.cast("int"))

    g = F.lower(F.col("gender"))
    first = F.when(g == "female", from_pool("female")).when(g == "male", from_pool("male")).otherwise(
        from_pool("other")
    )
    last = from_pool("surnames")
    placeholder = F.coalesce(
        F.lower(F.col("first_name")).startswith("first")
        | F.lower(F.col("last_name")).startswith("last"),
        F.lit(False),
    )
    email = F.lower(
        F.concat(
            F.regexp_replace(first, "[^a-zA-Z]", ""),
            F.lit("."),
            F.regexp_replace(last, "[^a-zA-Z]", ""),
            F.col("employee_id").cast("string"),
            F.lit("@example.com"),
        )
    )
    return _conform(employees, "employees").select(
        *[
            F.when(placeholder, new).otherwise(F.col(c)).alias(c) if new is not None else F.col(c)
            for c, new in (
                (f.name, {"first_name": first, "last_name": last, "email": email}.get(f.name))
                for f in SCHEMAS["employees"].fields
            )
        ]
    )


def backfill_job_id(employees: DataFrame, valid: DataFrame, job_roles: DataFrame) -> DataFrame:
    """Fill NULL job ids from the role named on the employee's valid extract row;
    a non-null job id never changes."""
    roles = bounded_broadcast(job_roles.select(F.col("job_title").alias("JobRole"), F.col("job_id").alias("_jid")))
    named = valid.select(F.col("EmployeeNumber").alias("employee_id"), "JobRole").join(roles, "JobRole")
    out = employees.join(named.select("employee_id", "_jid"), "employee_id", "left")
    return _conform(out.withColumn("job_id", F.coalesce(F.col("job_id"), F.col("_jid"))), "employees")


# DuckDB statements stating the deterministic build steps over the same tables
# (defaults: as_of 2026-12-31, months_back 18).

_VALID_EXTRACT_CTE = """
d0 AS (SELECT DISTINCT * FROM hr_extract),
c0 AS (SELECT EmployeeNumber, count(*) AS n FROM d0 WHERE EmployeeNumber IS NOT NULL GROUP BY 1),
valid AS (SELECT d0.* FROM d0 JOIN c0 ON c0.EmployeeNumber = d0.EmployeeNumber WHERE c0.n = 1)"""

BUILD_DEPARTMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY department_name) AS BIGINT) AS department_id, department_name
FROM (SELECT DISTINCT Department AS department_name FROM hr_extract WHERE Department IS NOT NULL)
"""

BUILD_JOB_ROLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_title) AS BIGINT) AS job_id, job_title
FROM (SELECT DISTINCT JobRole AS job_title FROM hr_extract WHERE JobRole IS NOT NULL)
"""

BUILD_EMPLOYEES_SQL = f"""
WITH {_VALID_EXTRACT_CTE}
SELECT v.EmployeeNumber AS employee_id, 'First' || v.EmployeeNumber AS first_name,
       'Last' || v.EmployeeNumber AS last_name, 'employee' || v.EmployeeNumber || '@example.com' AS email,
       v.Gender AS gender, v.MaritalStatus AS marital_status, d.department_id, j.job_id,
       v.JobLevel AS job_level, v.EducationField AS education_field, v.Education AS education,
       v.YearsAtCompany AS years_at_company, v.MonthlyIncome AS monthly_income, v.Attrition AS attrition
FROM valid v
LEFT JOIN departments d ON d.department_name = v.Department
LEFT JOIN job_roles j ON j.job_title = v.JobRole
"""

OPEN_SURVEY_SQL = """
SELECT * FROM surveys
UNION ALL
SELECT coalesce(max(survey_id), 0) + 1, 'Engagement', 4, 2026 FROM surveys
HAVING count(CASE WHEN survey_type = 'Engagement' AND quarter = 4 AND year = 2026 THEN 1 END) = 0
"""

MONTH_GRID_SQL = """
SELECT e.employee_id, CAST(m.month_start AS DATE) AS month_start
FROM employees e,
     (SELECT unnest(generate_series(DATE '2025-06-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS month_start) m
"""

BACKFILL_JOB_ID_SQL = f"""
WITH {_VALID_EXTRACT_CTE},
named AS (SELECT v.EmployeeNumber AS employee_id, j.job_id AS jid
          FROM valid v JOIN job_roles j ON j.job_title = v.JobRole)
SELECT e.employee_id, e.first_name, e.last_name, e.email, e.gender, e.marital_status, e.department_id,
       coalesce(e.job_id, n.jid) AS job_id, e.job_level, e.education_field, e.education,
       e.years_at_company, e.monthly_income, e.attrition
FROM employees e LEFT JOIN named n ON n.employee_id = e.employee_id
"""
