"""Parquet tables of a data folder, read with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    sep = "" if data_dir.endswith("/") else "/"
    return f"{data_dir}{sep}{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so a job that uses
    two columns reads two columns.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
