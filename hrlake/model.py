"""Table model of the workforce database: schemas, keys and declared rules.

The ten normalised tables and the flat staff extract they are built from have
fixed schemas. Every reader in the library applies these schemas explicitly,
so no job depends on schema inference and every column arrives with its
declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The ten tables, in the order reports list them.
TABLES = (
    "departments",
    "job_roles",
    "employees",
    "performance_reviews",
    "surveys",
    "survey_responses",
    "training_programs",
    "employee_training",
    "benefits",
    "employee_benefits",
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", L), ("department_name", S)),
    "job_roles": _schema(("job_id", L), ("job_title", S)),
    "employees": _schema(
        ("employee_id", L),
        ("first_name", S),
        ("last_name", S),
        ("email", S),
        ("gender", S),
        ("marital_status", S),
        ("department_id", L),
        ("job_id", L),
        ("job_level", I),
        ("education_field", S),
        ("education", I),
        ("years_at_company", I),
        ("monthly_income", I),
        ("attrition", S),
    ),
    "performance_reviews": _schema(
        ("review_id", L),
        ("employee_id", L),
        ("reviewer_id", L),
        ("review_date", D),
        ("review_period", S),
        ("score", I),
        ("comments", S),
    ),
    "surveys": _schema(("survey_id", L), ("survey_type", S), ("quarter", I), ("year", I)),
    "survey_responses": _schema(
        ("response_id", L),
        ("employee_id", L),
        ("survey_id", L),
        ("engagement_score", I),
        ("satisfaction_score", I),
        ("response_date", D),
    ),
    "training_programs": _schema(
        ("training_id", L), ("title", S), ("topic", S), ("duration_hours", I)
    ),
    "employee_training": _schema(
        ("record_id", L),
        ("employee_id", L),
        ("training_id", L),
        ("enrollment_date", D),
        ("completion_status", S),
    ),
    "benefits": _schema(
        ("benefit_id", L), ("benefit_name", S), ("benefit_type", S), ("description", S)
    ),
    "employee_benefits": _schema(
        ("record_id", L),
        ("employee_id", L),
        ("benefit_id", L),
        ("enrollment_date", D),
        ("status", S),
    ),
}

# The 35-column staff extract, in file order. EmployeeNumber is the only long.
_RAW_TEXT = {
    "Attrition", "BusinessTravel", "Department", "EducationField", "Gender",
    "JobRole", "MaritalStatus", "Over18", "OverTime",
}
RAW_COLUMNS = (
    "Age", "Attrition", "BusinessTravel", "DailyRate", "Department",
    "DistanceFromHome", "Education", "EducationField", "EmployeeCount",
    "EmployeeNumber", "EnvironmentSatisfaction", "Gender", "HourlyRate",
    "JobInvolvement", "JobLevel", "JobRole", "JobSatisfaction", "MaritalStatus",
    "MonthlyIncome", "MonthlyRate", "NumCompaniesWorked", "Over18", "OverTime",
    "PercentSalaryHike", "PerformanceRating", "RelationshipSatisfaction",
    "StandardHours", "StockOptionLevel", "TotalWorkingYears",
    "TrainingTimesLastYear", "WorkLifeBalance", "YearsAtCompany",
    "YearsInCurrentRole", "YearsSinceLastPromotion", "YearsWithCurrManager",
)
RAW_SCHEMA = _schema(
    *[(c, S if c in _RAW_TEXT else (L if c == "EmployeeNumber" else I)) for c in RAW_COLUMNS]
)

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: SCHEMAS[name].fields[0].name for name in TABLES}

# Columns the schema declares NOT NULL besides the primary keys.
NOT_NULL = {
    "departments": ("department_name",),
    "job_roles": ("job_title",),
    "employees": ("first_name", "last_name"),
    "performance_reviews": ("review_date",),
    "surveys": ("survey_type",),
    "survey_responses": ("response_date",),
    "training_programs": ("title",),
    "employee_training": ("enrollment_date",),
    "benefits": ("benefit_name",),
    "employee_benefits": ("enrollment_date",),
}

# Columns declared UNIQUE besides the primary keys.
UNIQUE = {"departments": ("department_name",), "job_roles": ("job_title",)}

# (table, column) -> (referenced table, referenced key).
FOREIGN_KEYS = {
    ("employees", "department_id"): ("departments", "department_id"),
    ("employees", "job_id"): ("job_roles", "job_id"),
    ("performance_reviews", "employee_id"): ("employees", "employee_id"),
    ("performance_reviews", "reviewer_id"): ("employees", "employee_id"),
    ("survey_responses", "employee_id"): ("employees", "employee_id"),
    ("survey_responses", "survey_id"): ("surveys", "survey_id"),
    ("employee_training", "employee_id"): ("employees", "employee_id"),
    ("employee_training", "training_id"): ("training_programs", "training_id"),
    ("employee_benefits", "employee_id"): ("employees", "employee_id"),
    ("employee_benefits", "benefit_id"): ("benefits", "benefit_id"),
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    ("employees", "first_name"): 50,
    ("employees", "last_name"): 50,
    ("employees", "email"): 120,
    ("employees", "attrition"): 10,
    ("employees", "gender"): 20,
    ("employees", "marital_status"): 20,
    ("performance_reviews", "review_period"): 20,
    ("employee_training", "completion_status"): 20,
    ("employee_benefits", "status"): 20,
    ("surveys", "survey_type"): 50,
    ("benefits", "benefit_type"): 50,
    ("departments", "department_name"): 100,
    ("job_roles", "job_title"): 100,
    ("employees", "education_field"): 100,
    ("training_programs", "title"): 100,
    ("training_programs", "topic"): 100,
    ("benefits", "benefit_name"): 100,
}

# Fact tables: rows with the same id are copies of one another.
FACT_IDS = {
    "performance_reviews": "review_id",
    "survey_responses": "response_id",
    "employee_training": "record_id",
    "employee_benefits": "record_id",
}

# The six employee measures the analysis describes and correlates.
MEASURES = (
    "years_at_company",
    "monthly_income",
    "latest_perf_score",
    "trainings_count",
    "latest_engagement",
    "latest_satisfaction",
)

DEFAULT_AS_OF = "2026-12-31"
