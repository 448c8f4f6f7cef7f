"""Building a complete HR database snapshot from the staff extract.

The steps run in dependency order (independent ones side by side) and each
one writes its table into the snapshot folder before any later step reads it
back, so every step starts
from stored data rather than a growing lineage, and a lost executor never
forces earlier steps to be recomputed. A step whose table is already complete
(``_SUCCESS`` present) is skipped, so rerunning a stopped build with the same
seed and ``as_of`` finishes the same snapshot without writing anything twice;
the one append (the review history) adds only months that still lack a
review, so it is idempotent too.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.model import DEFAULT_AS_OF, SCHEMAS, TABLES
from hrlake.operators import build
from hrlake.operators.quality import audit_constraints
from hrlake.session import intermediate_copies
from hrlake.sources.extract import check_extract, split_checked
from hrlake.sources.snapshot import append_rows, conform, has_table
from hrlake.sources.tables import HR, table_path


# Independent steps submitted at the same time.
STEP_THREADS = 4


def together(*steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=STEP_THREADS) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


class Snapshot:
    """A folder of typed tables written step by step."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str, like: str | None = None) -> DataFrame:
        schema = SCHEMAS.get(like or name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Write ``make()`` as table ``name`` unless it is already complete."""
        if not has_table(self.spark, self.path(name)):
            with intermediate_copies(self.spark):
                df = make()
                if name in SCHEMAS:
                    df = conform(df, name)
                df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)


def build_hr_database(
    spark: SparkSession,
    raw: DataFrame,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    seed: int = build.DEFAULT_SEED,
) -> DataFrame:
    """Build the ten tables from the raw extract into ``folder``.

    Also writes ``extract_checked`` (the distinct extract rows, each with its
    quarantine reason or NULL), ``extract_quarantine`` (the invalid ones) and
    ``audit`` (constraint violations of the written snapshot), plus the
    staging tables the steps read back. Returns
    (table, rows written) for the ten tables.
    """
    snap = Snapshot(spark, folder)
    extract = raw  # read as given; a rerun must pass the same extract
    empty_surveys = spark.createDataFrame([], SCHEMAS["surveys"])

    # Steps in the same wave depend only on earlier waves, so they are
    # submitted together and Spark runs their jobs side by side.
    checked, departments, job_roles, surveys, programs, benefits = together(
        lambda: snap.step("extract_checked", lambda: check_extract(extract)),
        lambda: snap.step("departments", lambda: build.build_departments(extract)),
        lambda: snap.step("job_roles", lambda: build.build_job_roles(extract)),
        lambda: snap.step("surveys", lambda: build.open_survey(empty_surveys, as_of)),
        lambda: snap.step("training_programs", lambda: build.seed_training_programs(spark)),
        lambda: snap.step("benefits", lambda: build.seed_benefits(spark)),
    )
    valid, quarantine = split_checked(checked)
    _, staff = together(
        lambda: snap.step("extract_quarantine", lambda: quarantine),
        lambda: snap.step(
            "stage_employees_unnamed", lambda: build.build_employees(valid, departments, job_roles)
        ),
    )

    def positions() -> DataFrame:
        return snap.step("stage_department_positions", lambda: build.department_positions(staff))

    *_, named = together(
        lambda: snap.step(
            "survey_responses",
            lambda: build.build_survey_responses(valid, staff, surveys, as_of, seed),
        ),
        lambda: snap.step(
            "stage_baseline_reviews",
            lambda: build.build_baseline_reviews(valid, staff, as_of, seed, positions()),
        ),
        lambda: snap.step(
            "employee_training", lambda: build.expand_training(valid, staff, programs, as_of, seed)
        ),
        lambda: snap.step(
            "employee_benefits", lambda: build.expand_benefits(staff, benefits, as_of, seed)
        ),
        lambda: snap.step("stage_employees_named", lambda: build.assign_names(staff)),
    )
    employees = snap.step("employees", lambda: build.backfill_job_id(named, valid, job_roles))

    # The reviews are written once, from two finished steps, so a rerun after a
    # stop at any point gives every review the same id.
    baseline = snap.read("stage_baseline_reviews")
    history = snap.step(
        "stage_review_history",
        lambda: build.append_review_history(employees, baseline, as_of, seed, positions=positions()),
    )
    snap.step("performance_reviews", lambda: append_rows(baseline, history, "performance_reviews"))

    hr = HR.at(spark, snap.folder)
    snap.step("audit", lambda: audit_constraints(hr))

    counts = [
        snap.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
