"""Loading and validating the flat staff extract.

The extract has no key, repeats rows, and sometimes re-sends an employee
number with different values. Loading keeps one clean row per employee
number and sets every other row aside with a reason:

* exact repeated rows collapse to one;
* a row with a NULL EmployeeNumber is quarantined as ``null_key``;
* an EmployeeNumber left on two or more different rows is ambiguous, so all of
  its rows are quarantined as ``conflicting_key`` and none wins.

Values are returned exactly as given: no trimming, case change or range repair.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.model import RAW_COLUMNS, RAW_SCHEMA
from hrlake.session import copy_location


def files_with_broken_lines(spark: SparkSession, path: str) -> set[str]:
    """The CSV files at ``path`` that may hold a line break inside quotes.

    In any other file quotes open and close on one line, so each line has an
    even number of them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    odd = spark.read.text(path).where(quotes % 2 == 1).select(F.input_file_name()).distinct()
    return {name for (name,) in odd.collect()}


def _literal_path(name: str) -> str:
    """A listed file's name as a path to read, without patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(name))


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract from CSV with a header, applying the declared schema and
    failing on malformed rows instead of silently nulling them.

    An empty field is NULL and ``""`` is empty text; quoted texts may hold
    quotes, written twice, and line breaks. Only files with such line breaks are
    read by one task each; large other ones are split among several.
    """
    reader = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        # With the default for NULL, empty text would be read as NULL too.
        .option("nullValue", "\0")
    )
    whole = files_with_broken_lines(spark, path)
    if not whole:
        return reader.csv(path)
    split = set(spark.read.text(path).inputFiles()) - whole
    rows = reader.option("multiLine", True).csv([_literal_path(f) for f in sorted(whole)])
    if split:
        rows = rows.union(reader.option("multiLine", False).csv([_literal_path(f) for f in sorted(split)]))
    return rows


def conform_extract(raw: DataFrame) -> DataFrame:
    """Cast the extract to its declared column names, order and types."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def check_extract(raw: DataFrame) -> DataFrame:
    """The distinct extract rows with ``reason``: NULL for a valid row, else
    ``null_key`` or ``conflicting_key``.

    Repeated rows collapse in one shuffle; the distinct rows per number are
    counted with a map-side partial aggregate and joined back on the number.
    """
    distinct = conform_extract(raw).distinct()
    per_number = (
        distinct.where(F.col("EmployeeNumber").isNotNull())
        .groupBy("EmployeeNumber")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    reason = (
        F.when(F.col("EmployeeNumber").isNull(), F.lit("null_key"))
        .when(F.col("_rows") > 1, F.lit("conflicting_key"))
    )
    return distinct.join(per_number, "EmployeeNumber", "left").select(
        *RAW_COLUMNS, reason.alias("reason")
    )


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``reason``, quarantined rows with it)."""
    valid = checked.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    return valid, checked.where(F.col("reason").isNotNull())


def load_hr_extract(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the extract into (valid rows, quarantined rows with ``reason``).

    The checked rows are stored once, and both results read them from there.
    """
    location = copy_location(raw.sparkSession, "extract-checked")
    checked = check_extract(raw)
    checked.write.parquet(location)
    return split_checked(raw.sparkSession.read.schema(checked.schema).parquet(location))


LOAD_HR_EXTRACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM hr_extract),
c AS (SELECT EmployeeNumber, count(*) AS n FROM d WHERE EmployeeNumber IS NOT NULL GROUP BY 1)
SELECT d.* FROM d JOIN c ON c.EmployeeNumber = d.EmployeeNumber WHERE c.n = 1
"""
