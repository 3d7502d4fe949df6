"""Shared helpers for the query plans: reading the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ensure_utc, read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a project table from ``tables_dir`` with the session pinned to UTC."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)

