"""Writing and reading typed table snapshots.

A snapshot is a folder with one Parquet table per HR table,
``<folder>/<table>.parquet``, written with the declared column names, order
and types. Spark's file commit makes each table write all-or-nothing: a
stopped job leaves no half-written table behind, and ``has_table`` tells a
resumed job which tables are already complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.model import SCHEMAS, TABLES
from hrlake.sources.tables import HR, table_path


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` to ``table``'s declared columns, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def append_rows(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``table`` with ``rows`` added; ``rows`` may carry only some of the
    declared columns (the rest are NULL), and the result has the declared
    columns, order and types of table ``name``."""
    return conform(conform(table, name).unionByName(rows, allowMissingColumns=True), name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write exists at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))


def create_hr_tables(hr: HR, folder: str) -> DataFrame:
    """Write the ten tables, typed, under ``folder`` and read them back.

    Rows are written exactly as given, repeats and dirty values included;
    checking them is the audit's job. Returns (table, rows read back).
    """
    spark = hr.spark
    counts = []
    for name in TABLES:
        path = table_path(folder, name)
        conform(hr.table(name), name).write.mode("overwrite").parquet(path)
        back = spark.read.schema(SCHEMAS[name]).parquet(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


CREATE_HR_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in TABLES
)
