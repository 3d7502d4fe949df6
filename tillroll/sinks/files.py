"""File sinks for silver and gold tables.

CSV is written with options that round-trip padded text, empty strings,
NULLs and text holding commas, quotes or newlines: header on, quote escaped
by doubling, NULL written as ``\\N``, no whitespace trimming; the reader
matches them and reads multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Text that looks like the NULL marker gets one more backslash in the file.
NULL_LIKE = r"^\\+N\z"


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV part files (one when ``single_file``)."""
    marked = df.withColumns({c: F.when(F.col(c).rlike(NULL_LIKE), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df)})
    out = marked.repartition(1) if single_file else marked
    opts = dict(CSV_OPTIONS, header=str(header).lower())
    out.write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` back under ``schema``."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.withColumns({c: F.when(F.col(c).rlike(NULL_LIKE), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _texts(df)})


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
