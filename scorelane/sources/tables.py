"""Named tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame; projections and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).loan_applications``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def model(self, name: str, status: str | None = "active", version: int | None = None):
        from scorelane.models import load_model

        return load_model(self.model_specs, name, status=status, version=version)
