"""Reports and reshapes over the bronze receipt table.

Per-receipt measures (item counts, totals) are computed inside each row with
array higher-order functions, so they need no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day_first_timestamp, parse_decimal_comma
from tillroll.operators.reshape import flatten_receipts as _flatten
from tillroll.operators.reshape import item_count, raw_items
from tillroll.plans.common import load
from tillroll.schemas import RECEIPT_FIELDS

# Strict day-first parsing in DuckDB terms, shared by the cross-check SQL below.
_DATE_SQL = (
    "CASE WHEN regexp_full_match(purchase_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(purchase_date, '%d/%m/%Y %H:%M:%S') END"
)


def _amount_sql(expr: str) -> str:
    """Decimal-comma amount parsing in DuckDB terms."""
    cleaned = f"regexp_replace(replace({expr}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


def _parsed_totals(array_col: str = "purchase") -> Column:
    """Parsed line totals of the item list.

    The field is extracted from the array before the lambda, so the scan reads
    only ``purchase.Vl Total`` from Parquet (nested column pruning), not every
    item field.
    """
    return F.transform(F.col(array_col).getField("Vl Total"), lambda x: parse_decimal_comma(x))


def basket_sizes(receipts: DataFrame) -> DataFrame:
    """Number of receipts rows per item count (0 for NULL or empty lists)."""
    return receipts.groupBy(item_count().alias("item_count")).agg(F.count(F.lit(1)).alias("receipts"))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the number of items per bronze receipt."""
    return basket_sizes(load(spark, tables_dir, "receipts"))


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(coalesce(len(purchase), 0) AS INTEGER) AS item_count, count(*) AS receipts
FROM receipts GROUP BY 1
"""


def totals_per_receipt(receipts: DataFrame) -> DataFrame:
    """Per receipts row: parsed time, item count, sum of parsed totals, unparsed count."""
    totals = _parsed_totals()
    parsed_sum = F.aggregate(
        totals,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x),
    )
    unparsed = F.size(F.filter(totals, lambda x: x.isNull()))
    return receipts.select(
        "access_key",
        "cnpj",
        parse_day_first_timestamp("purchase_date").alias("PURCHASED_AT"),
        item_count(via_field="Vl Total").alias("item_count"),
        F.when(totals.isNull(), F.lit(None).cast("double")).otherwise(parsed_sum).alias("total_value"),
        F.when(totals.isNull(), F.lit(0)).otherwise(unparsed).cast("int").alias("unparsed_totals"),
    )


def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze receipt row: parsed time, item count and sum of line totals."""
    return totals_per_receipt(load(spark, tables_dir, "receipts"))


RECEIPT_TOTALS_SQL = f"""
SELECT access_key, cnpj, {_DATE_SQL} AS PURCHASED_AT,
       CAST(coalesce(len(purchase), 0) AS INTEGER) AS item_count,
       (SELECT sum({_amount_sql('x."Vl Total"')}) FROM unnest(purchase) AS t(x)) AS total_value,
       CAST(coalesce((SELECT count(*) FROM unnest(purchase) AS t(x)
                      WHERE ({_amount_sql('x."Vl Total"')}) IS NULL), 0) AS INTEGER) AS unparsed_totals
FROM receipts
"""


def sales_by_state(receipts: DataFrame) -> DataFrame:
    """Receipts, items and parsed spend per state code (NULL is its own group)."""
    totals = _parsed_totals()
    per_row = receipts.select(
        "store_state_code",
        item_count(via_field="Vl Total").alias("_items"),
        F.aggregate(
            totals,
            F.lit(None).cast("double"),
            lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x),
        ).alias("_total"),
    )
    return per_row.groupBy("store_state_code").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_total").alias("total_value"),
    )


def state_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, items and spend per store state code from the bronze receipts."""
    return sales_by_state(load(spark, tables_dir, "receipts"))


STATE_SALES_SUMMARY_SQL = f"""
WITH r AS (
  SELECT store_state_code, coalesce(len(purchase), 0) AS n,
         (SELECT sum({_amount_sql('x."Vl Total"')}) FROM unnest(purchase) AS t(x)) AS v
  FROM receipts
)
SELECT store_state_code, count(*) AS receipts, CAST(sum(n) AS BIGINT) AS items, sum(v) AS total_value
FROM r GROUP BY 1
"""


def name_variants(receipts: DataFrame) -> DataFrame:
    """(cnpj, store) counts for tax IDs printed under two or more names.

    One aggregation gives the pair counts; the names-per-cnpj count is a
    second aggregation over those (small) pair rows, joined back on cnpj.
    """
    pairs = (
        receipts.where(F.col("cnpj").isNotNull() & F.col("store").isNotNull())
        .groupBy("cnpj", "store")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    multi = pairs.groupBy("cnpj").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(multi.select("cnpj"), "cnpj", "left_semi")


def store_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store tax IDs printed under more than one name, with each spelling's count."""
    return name_variants(load(spark, tables_dir, "receipts"))


STORE_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT cnpj, store, count(*) AS receipts FROM receipts
  WHERE cnpj IS NOT NULL AND store IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p WHERE cnpj IN (SELECT cnpj FROM p GROUP BY cnpj HAVING count(*) >= 2)
"""


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Receipt IDs held by two or more rows: copies and distinct versions.

    A version is a distinct whole row (all seven fields, item list in order,
    NULL equal to NULL).  Rows are first counted per (key, version) with
    map-side partial aggregation, so a heavily re-sent receipt collapses to
    one row per version before the per-key step.
    """
    version = F.struct(*[F.col(c) for c in RECEIPT_FIELDS], F.col("purchase"))
    per_version = receipts.groupBy("access_key", version.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("access_key")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def duplicate_receipt_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt IDs seen in several rows, telling exact re-sends from changed versions."""
    return duplicate_receipts(load(spark, tables_dir, "receipts"))


DUPLICATE_RECEIPT_REPORT_SQL = """
WITH v AS (
  SELECT access_key, store, cnpj, store_state_code, store_address, purchase_date, purchase,
         count(*) AS n
  FROM receipts GROUP BY ALL
)
SELECT access_key, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY access_key HAVING sum(n) >= 2
"""


def explode_receipt_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw-text row per receipt item with the receipt's ID, store and date text."""
    receipts = load(spark, tables_dir, "receipts")
    items = raw_items(receipts.withColumnRenamed("store", "STORE"), ("access_key", "STORE", "purchase_date"))
    return items.select(
        "access_key", "STORE", "purchase_date", "item_no",
        "CD_ITEM", "DS_ITEM", "QTDE", "UN", "VL_UNIT", "VL_TOTAL",
    )


EXPLODE_RECEIPT_ITEMS_SQL = """
SELECT access_key, store AS STORE, purchase_date, CAST(i AS INTEGER) AS item_no,
       purchase[i]."Código" AS CD_ITEM, purchase[i]."Descrição" AS DS_ITEM, purchase[i].Qtde AS QTDE,
       purchase[i].Un AS UN, purchase[i]."Vl Unit" AS VL_UNIT, purchase[i]."Vl Total" AS VL_TOTAL
FROM receipts, range(1, coalesce(len(purchase), 0) + 1) AS t(i)
"""


def purchase_dates(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "access_key", "purchase_date", parse_day_first_timestamp("purchase_date").alias("PURCHASED_AT")
    )


def parse_purchase_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first purchase time of every receipt, NULL when not in the exact format."""
    return purchase_dates(load(spark, tables_dir, "receipts"))


PARSE_PURCHASE_DATES_SQL = f"""
SELECT access_key, purchase_date, {_DATE_SQL} AS PURCHASED_AT FROM receipts
"""


def item_amounts(receipts: DataFrame, thousands: str | None = None) -> DataFrame:
    """Parsed quantity, unit price and total of every item, with its position."""
    items = raw_items(receipts, ("access_key",))
    return items.select(
        "access_key",
        "item_no",
        *[parse_decimal_comma(c, thousands).alias(c) for c in ("QTDE", "VL_UNIT", "VL_TOTAL")],
    )


def parse_item_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal-comma quantity, unit price and total of every item as numbers."""
    return item_amounts(load(spark, tables_dir, "receipts"))


PARSE_ITEM_AMOUNTS_SQL = f"""
SELECT access_key, CAST(i AS INTEGER) AS item_no,
       {_amount_sql('purchase[i].Qtde')} AS QTDE,
       {_amount_sql('purchase[i]."Vl Unit"')} AS VL_UNIT,
       {_amount_sql('purchase[i]."Vl Total"')} AS VL_TOTAL
FROM receipts, range(1, coalesce(len(purchase), 0) + 1) AS t(i)
"""


def parse_item_amounts_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount parsing that reads dots as thousands separators ('1.234,56' -> 1234.56)."""
    return item_amounts(load(spark, tables_dir, "receipts"), thousands=".")


def _grouped_amount_sql(expr: str) -> str:
    cleaned = f"replace(replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


PARSE_ITEM_AMOUNTS_GROUPED_SQL = f"""
SELECT access_key, CAST(i AS INTEGER) AS item_no,
       {_grouped_amount_sql('purchase[i].Qtde')} AS QTDE,
       {_grouped_amount_sql('purchase[i]."Vl Unit"')} AS VL_UNIT,
       {_grouped_amount_sql('purchase[i]."Vl Total"')} AS VL_TOTAL
FROM receipts, range(1, coalesce(len(purchase), 0) + 1) AS t(i)
"""


def flatten_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze receipts to typed purchase rows (explode, lift, parse)."""
    return _flatten(load(spark, tables_dir, "receipts"))


# Flattened, typed silver rows from the bronze receipts.
FLATTEN_RECEIPTS_SQL = f"""
SELECT purchase[i]."Código" AS CD_ITEM, purchase[i]."Descrição" AS DS_ITEM,
       {_amount_sql('purchase[i].Qtde')} AS QTDE, purchase[i].Un AS UN,
       {_amount_sql('purchase[i]."Vl Unit"')} AS VL_UNIT,
       {_amount_sql('purchase[i]."Vl Total"')} AS VL_TOTAL,
       store AS STORE, {_DATE_SQL} AS PURCHASED_AT
FROM receipts, range(1, coalesce(len(purchase), 0) + 1) AS t(i)
"""


def approx_distinct_receipts(receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct receipt IDs per store tax ID (re-sends count once)."""
    return (
        receipts.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(F.approx_count_distinct("access_key", rsd).cast("double").alias("estimated_receipts"))
    )


def approx_distinct_receipts_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct receipts per store tax ID, from the bronze receipts."""
    return approx_distinct_receipts(load(spark, tables_dir, "receipts"))
