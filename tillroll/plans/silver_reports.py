"""Reports over the silver purchase table.

Each ``<name>(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` and returns the report as a DataFrame; the ``*_SQL`` constant
beside it states the same result in plain SQL over tables registered under
their own names, for cross-checking in another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.common import load
from tillroll.plans.mining import normal_store_name
from tillroll.schemas import SILVER_COLUMNS


def daily_sales(silver: DataFrame) -> DataFrame:
    """Lines and spend per (STORE, UTC day); NULL store or time left out."""
    return (
        silver.where(F.col("STORE").isNotNull() & F.col("PURCHASED_AT").isNotNull())
        .groupBy("STORE", F.to_date("PURCHASED_AT").alias("purchase_day"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("VL_TOTAL").alias("total_value"))
    )


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily purchase lines and spend per store: the sales dashboard feed."""
    return daily_sales(load(spark, tables_dir, "silver_purchases"))


STORE_DAILY_SALES_SQL = """
SELECT STORE, CAST(PURCHASED_AT AS DATE) AS purchase_day, count(*) AS line_count,
       sum(VL_TOTAL) AS total_value
FROM silver_purchases
WHERE STORE IS NOT NULL AND PURCHASED_AT IS NOT NULL
GROUP BY 1, 2
"""


def total_mismatches(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines whose total differs from quantity x unit price by more than ``tolerance``."""
    expected = F.col("QTDE") * F.col("VL_UNIT")
    return (
        silver.where(F.col("QTDE").isNotNull() & F.col("VL_UNIT").isNotNull() & F.col("VL_TOTAL").isNotNull())
        .select(*SILVER_COLUMNS, expected.alias("expected_total"))
        .withColumn("difference", F.col("VL_TOTAL") - F.col("expected_total"))
        .where(F.abs("difference") > F.lit(tolerance))
    )


def line_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines whose total is not quantity x unit price (beyond one cent)."""
    return total_mismatches(load(spark, tables_dir, "silver_purchases"))


LINE_TOTAL_MISMATCH_SQL = """
SELECT *, QTDE * VL_UNIT AS expected_total, VL_TOTAL - QTDE * VL_UNIT AS difference
FROM silver_purchases
WHERE QTDE IS NOT NULL AND VL_UNIT IS NOT NULL AND VL_TOTAL IS NOT NULL
  AND abs(VL_TOTAL - QTDE * VL_UNIT) > 0.01
"""


def _priced(silver: DataFrame) -> DataFrame:
    return silver.where(
        F.col("CD_ITEM").isNotNull() & F.col("VL_UNIT").isNotNull() & (F.col("VL_UNIT") > 0)
    )


def monthly_unit_prices(silver: DataFrame) -> DataFrame:
    """Min, max and mean unit price per (product code, month)."""
    return (
        _priced(silver)
        .where(F.col("PURCHASED_AT").isNotNull())
        .groupBy("CD_ITEM", F.date_format("PURCHASED_AT", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("VL_UNIT").alias("min_unit_price"),
            F.max("VL_UNIT").alias("max_unit_price"),
            F.avg("VL_UNIT").alias("avg_unit_price"),
        )
    )


def unit_price_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly minimum, maximum and mean unit price per product code."""
    return monthly_unit_prices(load(spark, tables_dir, "silver_purchases"))


UNIT_PRICE_BY_MONTH_SQL = """
SELECT CD_ITEM, strftime(PURCHASED_AT, '%Y-%m') AS month, count(*) AS line_count,
       min(VL_UNIT) AS min_unit_price, max(VL_UNIT) AS max_unit_price,
       avg(VL_UNIT) AS avg_unit_price
FROM silver_purchases
WHERE CD_ITEM IS NOT NULL AND PURCHASED_AT IS NOT NULL AND VL_UNIT IS NOT NULL AND VL_UNIT > 0
GROUP BY 1, 2
"""


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per store, the k descriptions with the largest spend (ties by description).

    Spend is first aggregated per (store, description) with map-side partial
    sums, so the window only ranks one row per description; a store that
    holds a large share of the lines still ranks only its distinct
    descriptions.
    """
    per_item = (
        silver.where(F.col("STORE").isNotNull() & F.col("DS_ITEM").isNotNull() & F.col("VL_TOTAL").isNotNull())
        .groupBy("STORE", "DS_ITEM")
        .agg(F.sum("VL_TOTAL").alias("total_value"), F.count(F.lit(1)).alias("line_count"))
    )
    w = Window.partitionBy("STORE").orderBy(F.col("total_value").desc(), F.col("DS_ITEM").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("STORE", "rank", "DS_ITEM", "total_value", "line_count")
    )


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling product descriptions by spend in every store."""
    return top_products(load(spark, tables_dir, "silver_purchases"), 10)


TOP_PRODUCTS_PER_STORE_SQL = """
SELECT STORE, rank, DS_ITEM, total_value, line_count FROM (
  SELECT STORE, DS_ITEM, sum(VL_TOTAL) AS total_value, count(*) AS line_count,
         CAST(row_number() OVER (PARTITION BY STORE ORDER BY sum(VL_TOTAL) DESC, DS_ITEM ASC) AS INTEGER) AS rank
  FROM silver_purchases
  WHERE STORE IS NOT NULL AND DS_ITEM IS NOT NULL AND VL_TOTAL IS NOT NULL
  GROUP BY STORE, DS_ITEM
) WHERE rank <= 10
"""


def unit_price_outliers(silver: DataFrame, factor: float = 3.0) -> DataFrame:
    """Priced lines whose unit price exceeds ``factor`` x the code's exact median.

    The median is an aggregate per product code (Spark keeps a count per
    distinct price, merged map-side), joined back to the lines; Catalyst
    broadcasts the per-code table when its measured size allows.
    """
    priced = _priced(silver)
    medians = priced.groupBy("CD_ITEM").agg(F.median("VL_UNIT").alias("median_unit_price"))
    return (
        priced.join(medians, "CD_ITEM")
        .where(F.col("VL_UNIT") > F.lit(factor) * F.col("median_unit_price"))
        .select(*SILVER_COLUMNS, "median_unit_price")
    )


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines priced above three times the median unit price of their product code."""
    return unit_price_outliers(load(spark, tables_dir, "silver_purchases"))


PRICE_OUTLIERS_SQL = """
WITH priced AS (
  SELECT * FROM silver_purchases WHERE CD_ITEM IS NOT NULL AND VL_UNIT IS NOT NULL AND VL_UNIT > 0
), m AS (
  SELECT CD_ITEM, median(VL_UNIT) AS median_unit_price FROM priced GROUP BY CD_ITEM
)
SELECT p.*, m.median_unit_price FROM priced p JOIN m USING (CD_ITEM)
WHERE p.VL_UNIT > 3 * m.median_unit_price
"""


def price_levels(silver: DataFrame) -> DataFrame:
    """What each store's sales cost against the market price of the same products in the same month.

    Only 13-digit codes are compared, since shorter ones are a shop's own, and
    only where at least two stores sold the product that month.  Lines are
    summed per product, month and store first, so a dominant store is one row
    of each product's market.
    """
    finite = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("QTDE", "VL_UNIT")]
    per_store = (
        silver.where(finite[0] & finite[1] & F.col("PURCHASED_AT").isNotNull() & F.col("CD_ITEM").rlike(r"\A[0-9]{13}\z"))
        .withColumn("store", normal_store_name(F.col("STORE"))).where("store <> ''")
        .groupBy("CD_ITEM", F.date_format("PURCHASED_AT", "yyyy-MM").alias("month"), "store")
        .agg(F.sum("QTDE").alias("quantity"), F.sum(F.col("QTDE") * F.col("VL_UNIT")).alias("cost"))
    )
    market = Window.partitionBy("CD_ITEM", "month")
    compared = (
        per_store.withColumn("stores", F.count(F.lit(1)).over(market))
        .withColumn("market_price", F.sum("cost").over(market) / F.sum("quantity").over(market))
        .where("stores >= 2")
    )
    totals = compared.groupBy("store").agg(
        F.count_distinct("CD_ITEM").alias("products"), F.sum("cost").alias("actual_cost"),
        F.sum(F.col("quantity") * F.col("market_price")).alias("market_cost"),
    )
    return totals.withColumn("price_level", F.col("actual_cost") / F.col("market_cost"))


def store_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expensive each store is compared with the market."""
    return price_levels(load(spark, tables_dir, "silver_purchases"))


STORE_PRICE_LEVEL_SQL = r"""
WITH r AS (
  SELECT CD_ITEM, strftime(PURCHASED_AT, '%Y-%m') AS month, QTDE, VL_UNIT,
         trim(regexp_replace(lower(STORE), '\s+', ' ', 'g')) AS store_name
  FROM silver_purchases
  WHERE PURCHASED_AT IS NOT NULL AND QTDE > 0 AND isfinite(QTDE) AND VL_UNIT > 0 AND isfinite(VL_UNIT)
    AND regexp_full_match(CD_ITEM, '[0-9]{13}')
), m AS (
  SELECT CD_ITEM, month, sum(QTDE * VL_UNIT) / sum(QTDE) AS price FROM r WHERE store_name <> ''
  GROUP BY 1, 2 HAVING count(DISTINCT store_name) >= 2
)
SELECT store_name AS store, count(DISTINCT CD_ITEM) AS products, sum(QTDE * VL_UNIT) AS actual_cost,
       sum(QTDE * price) AS market_cost, sum(QTDE * VL_UNIT) / sum(QTDE * price) AS price_level
FROM r JOIN m USING (CD_ITEM, month) WHERE store_name <> '' GROUP BY 1
"""


def repeated_lines(silver: DataFrame) -> DataFrame:
    """Groups of identical lines (NULL equal to NULL) of size two or more."""
    return (
        silver.groupBy(*SILVER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical silver lines that occur more than once, with their counts."""
    return repeated_lines(load(spark, tables_dir, "silver_purchases"))


REPEATED_PURCHASE_LINES_SQL = """
SELECT CD_ITEM, DS_ITEM, QTDE, UN, VL_UNIT, VL_TOTAL, STORE, PURCHASED_AT, count(*) AS copies
FROM silver_purchases
GROUP BY ALL
HAVING count(*) >= 2
"""


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order (every column ascending, NULLs first).

    Runs as a per-partition top-n followed by a merge of the partial tops.
    """
    cols = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def purchase_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the silver table in a fixed order, for inspection."""
    return preview(load(spark, tables_dir, "silver_purchases"), n, SILVER_COLUMNS)


PURCHASE_PREVIEW_SQL = """
SELECT * FROM silver_purchases
ORDER BY CD_ITEM ASC NULLS FIRST, DS_ITEM ASC NULLS FIRST, QTDE ASC NULLS FIRST,
         UN ASC NULLS FIRST, VL_UNIT ASC NULLS FIRST, VL_TOTAL ASC NULLS FIRST,
         STORE ASC NULLS FIRST, PURCHASED_AT ASC NULLS FIRST
LIMIT 20
"""


def approx_distinct_descriptions(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct descriptions per store.

    ``rsd`` 0.01 keeps the stated 5 % bound at five standard errors; the
    sketches merge map-side, so a dominant store costs no more than others.
    """
    return (
        silver.where(F.col("STORE").isNotNull() & F.col("DS_ITEM").isNotNull())
        .groupBy("STORE")
        .agg(F.approx_count_distinct("DS_ITEM", rsd).cast("double").alias("estimated_distinct"))
    )


def approx_distinct_descriptions_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct product descriptions sold in each store."""
    return approx_distinct_descriptions(load(spark, tables_dir, "silver_purchases"))


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per product code.

    ``percentile_approx`` keeps a mergeable quantile summary per code with
    rank error 1/accuracy of the count, well inside the 1 % required.
    """
    return (
        _priced(silver)
        .groupBy("CD_ITEM")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.percentile_approx("VL_UNIT", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "CD_ITEM",
            "line_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 and p90 unit price per product code, bounded rank error."""
    return approx_price_quantiles(load(spark, tables_dir, "silver_purchases"))
