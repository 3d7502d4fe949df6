"""Silver tables in a relational database, reached over JDBC.

The silver table may live in a database (PostgreSQL in production).  These
functions load it, read it back in parallel, and push pair searches into the
database as SQL text, because a case-insensitive substring test is not a
filter Spark can push down by itself.

Every term is rendered as an escaped string literal and every identifier is
quoted, so a quote inside a term is searched literally and cannot change the
query.  ``LIKE`` always carries an explicit ``ESCAPE`` clause, since default
escape characters differ between databases.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.matching import quote_identifier, sql_string_literal
from tillroll.schemas import SILVER_COLUMNS, silver_schema

ESCAPE_CHAR = "!"


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)


def connection_from_session(spark: SparkSession) -> Connection | None:
    """Connection named by ``spark.tillroll.jdbc.url`` (driver, user, password optional)."""
    url = spark.conf.get("spark.tillroll.jdbc.url", None)
    if not url:
        return None
    props = {}
    for key in ("driver", "user", "password"):
        value = spark.conf.get(f"spark.tillroll.jdbc.{key}", None)
        if value:
            props[key] = value
    return Connection(url, props)


def unique_table_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:8]}"


def qualified(table: str, schema: str | None = None) -> str:
    """Quoted ``schema.table`` name."""
    name = quote_identifier(table)
    return f"{quote_identifier(schema)}.{name}" if schema else name


def overwrite_table(df: DataFrame, conn: Connection, table: str, schema: str | None = None) -> None:
    """Drop, recreate and load ``table`` (batched inserts from every partition)."""
    df.write.jdbc(conn.url, qualified(table, schema), mode="overwrite", properties=conn.properties)


def append_table(df: DataFrame, conn: Connection, table: str, schema: str | None = None) -> None:
    """Append rows to ``[schema.]table``, creating it when absent."""
    df.write.jdbc(conn.url, qualified(table, schema), mode="append", properties=conn.properties)


def table_scan(
    spark: SparkSession,
    conn: Connection,
    table: str,
    schema: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` range slices of ``partition_column``.

    Spark puts NULLs of the partition column in the first slice, so no row is
    lost.
    """
    props = dict(conn.properties, fetchsize=str(fetch_size))
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(conn.url, qualified(table, schema), properties=props)
    return spark.read.jdbc(
        conn.url,
        qualified(table, schema),
        column=quote_identifier(partition_column),
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def like_term_literal(term: str) -> str:
    """``'%term%'`` with ``!`` escaped, so only ``%`` and ``_`` are wildcards."""
    escaped = term.replace(ESCAPE_CHAR, ESCAPE_CHAR * 2)
    return sql_string_literal(f"%{escaped}%")


def pair_predicate(item: str, loja: str, text_col: str = "DS_ITEM", store_col: str = "STORE") -> str:
    """SQL predicate for one (product, store) pair, case-insensitive."""
    return (
        f"(LOWER({quote_identifier(text_col)}) LIKE LOWER({like_term_literal(item)}) ESCAPE '{ESCAPE_CHAR}'"
        f" AND LOWER({quote_identifier(store_col)}) LIKE LOWER({like_term_literal(loja)}) ESCAPE '{ESCAPE_CHAR}')"
    )


def _usable_pairs(pairs: DataFrame, max_pairs: int) -> list[tuple[str, str]]:
    rows = pairs.select("item", "loja").limit(max_pairs + 1).collect()
    if len(rows) > max_pairs:
        raise ValueError(f"more than {max_pairs} search pairs; search in Spark instead")
    return [(r["item"], r["loja"]) for r in rows if r["item"] is not None and r["loja"] is not None]


def predicate_scan(
    spark: SparkSession, conn: Connection, table: str, pairs: DataFrame,
    schema: str | None = None, max_pairs: int = 1000,
) -> DataFrame:
    """One database query per pair, one partition each, results concatenated.

    A row matching k pairs comes back k times.  No usable pair gives no rows.
    """
    preds = [pair_predicate(i, l) for i, l in _usable_pairs(pairs, max_pairs)]
    if not preds:
        return spark.createDataFrame([], silver_schema())
    return spark.read.jdbc(conn.url, qualified(table, schema), predicates=preds, properties=conn.properties)


def any_pair_query(table_sql: str, pairs: list[tuple[str, str]]) -> str:
    """Derived-table query that ORs all pair predicates."""
    cols = ", ".join(quote_identifier(c) for c in SILVER_COLUMNS)
    where = " OR ".join(pair_predicate(i, l) for i, l in pairs)
    return f"(SELECT {cols} FROM {table_sql} WHERE {where}) t"


def pushdown_scan(
    spark: SparkSession, conn: Connection, table: str, pairs: DataFrame,
    schema: str | None = None, max_pairs: int = 1000,
) -> DataFrame:
    """One database query ORing every pair; each matching row once."""
    usable = _usable_pairs(pairs, max_pairs)
    if not usable:
        return spark.createDataFrame([], silver_schema())
    return spark.read.jdbc(conn.url, any_pair_query(qualified(table, schema), usable), properties=conn.properties)


def database_roundtrip(
    spark: SparkSession,
    silver: DataFrame,
    conn: Connection,
    table: str,
    schema: str | None = None,
    num_partitions: int = 8,
    partition_column: str = "PURCHASED_AT",
) -> DataFrame:
    """Create and load ``table`` from silver, then read the whole table back in parallel.

    The read is split into ``num_partitions`` ranges of ``partition_column``
    between its minimum and maximum (one aggregate over silver); rows whose
    value is NULL are read by the first range, so nothing is lost.
    """
    overwrite_table(silver, conn, table, schema)
    bounds = silver.agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
    ).first()
    if bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        return table_scan(spark, conn, table, schema)
    return table_scan(
        spark, conn, table, schema,
        partition_column=partition_column,
        lower_bound=str(bounds["lo"]),
        upper_bound=str(bounds["hi"]),
        num_partitions=num_partitions,
    )
