"""Streaming versions of the department sentiment, monthly score trend and
latest-review reports.

Each query deduplicates arriving facts by id in its state (so a copy that
arrives again, however late, counts once), keeps per-key sums and counts in
its aggregation state, and writes changed keys to a ``ChangeLog``. Rounded
means are derived from the stored sums when the table is read, so they are
exact. Arrival order does not matter: late rows simply update their key.

The id state grows with the number of distinct ids; give large streams a
disk-backed state store (``spark.sql.streaming.stateStore.providerClass`` set
to the RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions.exprs import latest, mean2
from hrlake.operators.joins import bounded_broadcast
from hrlake.streaming.changelog import ChangeLog, read_stream, run_until_caught_up


def stream_department_sentiment(
    spark: SparkSession,
    responses_path: str,
    employees: DataFrame,
    departments: DataFrame,
    out: str,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Department engagement and satisfaction kept current as responses arrive."""
    responses = read_stream(spark, responses_path, "survey_responses", files_per_trigger)
    staff = employees.select("employee_id", "department_id").join(
        bounded_broadcast(departments.select("department_id", "department_name")), "department_id"
    )
    per_dept = (
        responses.dropDuplicates(["response_id"])
        .join(staff, "employee_id")
        .groupBy("department_name")
        .agg(
            F.sum("engagement_score").alias("es"),
            F.count("engagement_score").alias("en"),
            F.sum("satisfaction_score").alias("ss"),
            F.count("satisfaction_score").alias("sn"),
            F.count(F.lit(1)).alias("responses"),
        )
    )
    log = ChangeLog(out, ["department_name"])
    run_until_caught_up(per_dept, log, checkpoint, "department_sentiment")
    return read_department_sentiment(spark, out)


def read_department_sentiment(spark: SparkSession, out: str) -> DataFrame:
    t = ChangeLog(out, ["department_name"]).read(spark)
    return t.select(
        "department_name",
        mean2(F.col("es"), F.col("en")).alias("avg_engagement"),
        mean2(F.col("ss"), F.col("sn")).alias("avg_satisfaction"),
        F.col("responses").cast("long"),
    )


def stream_monthly_performance(
    spark: SparkSession,
    reviews_path: str,
    out: str,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly rounded mean score and review count kept current as reviews arrive."""
    reviews = read_stream(spark, reviews_path, "performance_reviews", files_per_trigger)
    per_month = (
        reviews.dropDuplicates(["review_id"])
        .groupBy(F.trunc("review_date", "month").alias("month"))
        .agg(F.sum("score").alias("s"), F.count("score").alias("n"), F.count(F.lit(1)).alias("reviews"))
    )
    run_until_caught_up(per_month, ChangeLog(out, ["month"]), checkpoint, "monthly_performance")
    return read_monthly_performance(spark, out)


def read_monthly_performance(spark: SparkSession, out: str) -> DataFrame:
    t = ChangeLog(out, ["month"]).read(spark)
    return t.select(
        "month", mean2(F.col("s"), F.col("n")).alias("avg_score"), F.col("reviews").cast("long")
    )


def stream_latest_review(
    spark: SparkSession,
    reviews_path: str,
    out: str,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Each employee's latest review (largest date, then id), upserted as reviews arrive.

    The maximum is unaffected by copies and by arrival order, so no id state
    is needed: the state holds one row per employee.
    """
    reviews = read_stream(spark, reviews_path, "performance_reviews", files_per_trigger)
    per_emp = (
        reviews.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(latest("review_date", "review_id", "score").alias("r"))
        .select("employee_id", "r.review_id", "r.review_date", "r.score")
    )
    run_until_caught_up(per_emp, ChangeLog(out, ["employee_id"]), checkpoint, "latest_review")
    return ChangeLog(out, ["employee_id"]).read(spark).select(
        "employee_id", "review_id", "review_date", "score"
    )


# The batch statement each stream converges to, over the whole table.
STREAM_LATEST_REVIEW_SQL = """
SELECT employee_id, review_id, review_date, score FROM (
  SELECT employee_id, review_id, review_date, score,
         row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC) AS rn
  FROM performance_reviews WHERE employee_id IS NOT NULL)
WHERE rn = 1
"""
