"""Typed reads of the ten HR tables and the staff extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.model import RAW_SCHEMA, SCHEMAS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one HR table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_extract(spark: SparkSession, root: str, name: str = "hr_extract") -> DataFrame:
    """Read the raw staff extract stored as Parquet with its declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, name))


class HR:
    """The ten normalised tables as DataFrames, read on first use.

    Build it from a folder (``HR.at(spark, root)``) or from DataFrames
    (``HR(spark, employees=df, ...)``); tables not given are read from the
    folder when one is set.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "HR":
        return cls(spark, root)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"table {name} was not given and no folder is set")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "HR":
        """A new bundle with some tables swapped."""
        merged = {n: self.table(n) for n in self._frames}
        merged.update(frames)
        return HR(self.spark, self.root, **merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)
