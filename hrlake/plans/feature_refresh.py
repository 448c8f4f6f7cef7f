"""Keeping the analysis table current from new deliveries alone.

What the table needs of an employee's facts merges: the newer of two reviews,
the newer of two responses, the sum of enrolments not seen before. So the
merged facts are stored by employee beside the table, and a delivery is reduced
the same way and merged with them. Earlier fact rows are never read again; of
enrolments the ids are kept, since a copy of an old one must not count twice.

A store is a folder. Each merge writes a new version and then adds one line to
the log, which alone says what is current. A run that stops before leaves the
store as it was, and a delivery in the log is not merged again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.operators.features import last_responses, last_reviews, with_staff
from hrlake.sources.snapshot import has_table
from hrlake.sources.tables import HR

CHANGING = ("latest_perf_score", "trainings_count", "latest_engagement", "latest_satisfaction")
LOG = "version int, delivery string, folder string"
MERGED = (
    "employee_id long, review struct<review_date: date, review_id: long, score: int>, "
    "response struct<response_date: date, response_id: long, engagement_score: int, satisfaction_score: int>, trainings long"
)


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/log"
    return spark.read.schema(LOG).parquet(path) if has_table(spark, path) else spark.createDataFrame([], LOG)


def _current(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The number of the latest version, and its folder."""
    last = _log(spark, store).orderBy(F.desc("version")).first()
    return (last.version, last.folder) if last else (0, None)


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """The current analysis table of ``store``."""
    _, folder = _current(spark, store)
    if folder is None:
        raise ValueError(f"nothing merged yet: {store}")
    return spark.read.parquet(f"{folder}/features")


def merge_delivery(hr: HR, store: str, delivery: str) -> DataFrame:
    """Merge the facts of ``hr`` into ``store`` under the name ``delivery``.

    ``hr`` holds the new reviews, responses and enrolments only, and all
    employees, departments and job roles as they are now. The stored table then
    equals ``employee_features`` over all facts merged so far: a late row never
    replaces a newer one, and copies count once, also across deliveries.

    Returns one row per employee for whom a column of ``CHANGING`` changed, with
    its value before as ``previous_<column>``; no rows if the delivery was merged
    before. One merge may run on a store at a time.
    """
    spark, store = hr.spark, store.rstrip("/")
    version, old = _current(spark, store)
    names = [c for column in CHANGING for c in (f"now.{column}",)] + [f"before.{c} as previous_{c}" for c in CHANGING]
    if not _log(spark, store).where(F.col("delivery") == delivery).isEmpty():
        same = spark.read.parquet(f"{old}/features")
        return same.alias("now").join(same.alias("before"), "employee_id").where("false").selectExpr("employee_id", *names)

    new = f"{store}/version-{uuid.uuid4().hex}"
    enrolled = hr.employee_training.where("employee_id is not null").select("employee_id", "record_id")
    enrolled = enrolled.dropDuplicates(["record_id"])
    if old:
        folders = [row.folder for row in _log(spark, store).select("folder").collect()]  # one for each delivery
        seen = spark.read.schema("record_id long").parquet(*[f"{folder}/enrolments" for folder in folders])
        enrolled = enrolled.join(seen, "record_id", "left_anti")
    enrolled.write.parquet(f"{new}/enrolments")
    trainings = spark.read.schema("employee_id long, record_id long").parquet(f"{new}/enrolments")
    trainings = trainings.groupBy("employee_id").agg(F.count(F.lit(1)).alias("trainings"))

    facts = last_reviews(hr.performance_reviews).join(last_responses(hr.survey_responses), "employee_id", "full")
    facts = facts.join(trainings, "employee_id", "full").select("employee_id", "review", "response", "trainings")
    before = spark.read.schema(MERGED).parquet(f"{old}/merged") if old else spark.createDataFrame([], MERGED)
    (
        before.unionByName(facts)
        .groupBy("employee_id")
        .agg(F.max("review").alias("review"), F.max("response").alias("response"), F.sum("trainings").alias("trainings"))
        .write.parquet(f"{new}/merged")
    )
    with_staff(hr, spark.read.schema(MERGED).parquet(f"{new}/merged")).write.parquet(f"{new}/features")
    spark.createDataFrame([(version + 1, delivery, new)], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")

    now = spark.read.parquet(f"{new}/features")
    known = spark.read.parquet(f"{old}/features") if old else now.where("false")
    changed = F.lit(False)
    for column in CHANGING:
        changed = changed | ~F.col(f"now.{column}").eqNullSafe(F.col(f"before.{column}"))
    return now.alias("now").join(known.alias("before"), "employee_id", "left").where(changed).selectExpr("employee_id", *names)
