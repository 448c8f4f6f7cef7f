"""A storage layout for reports by employee.

Employees and their facts are stored as tables of the catalogue, bucketed and
sorted by ``employee_id``. Spark then knows that all rows of an employee lie in
the same bucket of each table, so grouping by employee and joining facts with
staff need no shuffle. The one shuffle happens here, when a snapshot is stored,
and every report on it saves its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from hrlake.model import TABLES
from hrlake.session import fresh_location
from hrlake.sources.snapshot import conform
from hrlake.sources.tables import HR

BY_EMPLOYEE = ("employees", "performance_reviews", "survey_responses", "employee_training", "employee_benefits")


def store_by_employee(hr: HR, folder: str | None = None, prefix: str | None = None, buckets: int | None = None) -> HR:
    """Store the tables of ``BY_EMPLOYEE`` and return ``hr`` reading from them.

    They become tables ``<prefix>_<table>`` of the catalogue with their files
    under ``folder``, both new names unless given; drop them there when they are
    no longer needed. ``buckets``, as many as shuffle partitions unless given,
    should leave a few hundred megabytes to each. Rows are stored as given,
    repeats included; those without an employee share one bucket. One task
    reads a bucket as a stream, so an employee with very many facts makes it
    slow, not large. Spark joins without a shuffle only while
    ``spark.sql.sources.bucketing.enabled`` holds and both sides have the same buckets.
    """
    spark = hr.spark
    folder = (folder or fresh_location(spark, "by-employee")).rstrip("/")
    prefix = prefix or f"hr_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = {}
    for table in BY_EMPLOYEE:
        rows = conform(hr.table(table), table)
        (
            # One file for each bucket, so that it is read in order.
            rows.repartition(buckets, F.col("employee_id"))
            .write.bucketBy(buckets, "employee_id")
            .sortBy("employee_id")
            .saveAsTable(f"{prefix}_{table}", "parquet", "error", path=f"{folder}/{table}")
        )
        stored[table] = spark.table(f"{prefix}_{table}")
    lookups = {table: hr.table(table) for table in TABLES if table not in BY_EMPLOYEE}
    return HR(spark, **lookups, **stored)
