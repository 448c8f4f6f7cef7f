"""Copying the HR tables out of an operational relational database.

Each table is read over JDBC in parallel slices of its integer primary key
(``partitionColumn`` with bounds taken from the table itself), so no single
connection streams a whole table, and is written typed into the analysis
store as ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.model import PRIMARY_KEYS, TABLES
from hrlake.sources.snapshot import conform
from hrlake.sources.tables import table_path


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``partitions`` key ranges."""
    props = dict(properties or {})
    key = PRIMARY_KEYS.get(table)
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(int(partitions), 1),
        properties=props,
    )


def import_hr_tables(
    spark: SparkSession,
    url: str,
    folder: str,
    properties: dict[str, str] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Copy the ten tables into ``folder``; returns (table, rows copied)."""
    counts = []
    for name in TABLES:
        path = table_path(folder, name)
        conform(read_jdbc(spark, url, name, properties, partitions), name).write.mode(
            "overwrite"
        ).parquet(path)
        counts.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
