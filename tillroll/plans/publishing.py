"""Publishing jobs: silver loads and gold tables.

Outputs go under a folder the caller passes (``out_dir``); the
``(spark, tables_dir)`` entry points take a fresh folder under the cluster's
shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.categorize import RuleSet, categorize, load_rules
from tillroll.operators.reshape import flatten_receipts, to_english_names
from tillroll.plans.common import load
from tillroll.plans.labelling import LABELLED_SILVER_CTE, store_category_month
from tillroll.plans.receipt_reports import FLATTEN_RECEIPTS_SQL
from tillroll.schemas import SILVER_COLUMNS
from tillroll.session import new_work_dir
from tillroll.sinks import files

GOLD_COLUMNS = ["DESCRIPTION", "IS_FOOD", "FOOD_TYPE"]
GOLD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in GOLD_COLUMNS])


def gold_rows(silver: DataFrame, rules: RuleSet | DataFrame) -> DataFrame:
    """Three-column gold rows: English-named description with its label."""
    labelled = categorize(silver.select("DS_ITEM"), rules)
    return to_english_names(labelled).select(*GOLD_COLUMNS)


def publish_gold(spark: SparkSession, silver: DataFrame, rules: RuleSet | DataFrame, out_dir: str) -> DataFrame:
    """Label silver, write gold as CSV (lossless options) and Parquet, plus the unmatched report.

    Gold is materialised once as Parquet; the CSV copy and the unmatched
    report are derived from that copy instead of relabelling silver.
    """
    gold = gold_rows(silver, rules)
    files.write_parquet(gold, f"{out_dir}/gold_parquet")
    stored = spark.read.parquet(f"{out_dir}/gold_parquet")
    files.write_csv(stored, f"{out_dir}/gold_csv")
    report = stored.where(F.col("FOOD_TYPE") == "Non-food").select("DESCRIPTION")
    files.write_parquet(report, f"{out_dir}/unmatched_report")
    return stored


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every silver purchase and publish the gold table (CSV, Parquet, report)."""
    silver = load(spark, tables_dir, "silver_purchases")
    rules = load(spark, tables_dir, "category_rules")
    out = new_work_dir(spark, "gold")
    publish_gold(spark, silver, rules, out)
    return files.read_csv(spark, f"{out}/gold_csv", GOLD_SCHEMA)


SILVER_TO_GOLD_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT DS_ITEM AS DESCRIPTION, IS_FOOD, FOOD_TYPE FROM labelled
"""


def receipts_gold(receipts: DataFrame, rules: RuleSet | DataFrame) -> DataFrame:
    """Bronze receipts to labelled gold rows with English column names."""
    return to_english_names(categorize(flatten_receipts(receipts), rules))


def receipts_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten, type and label bronze receipts in one job; write gold and the report."""
    receipts = load(spark, tables_dir, "receipts")
    rules = load(spark, tables_dir, "category_rules")
    out = new_work_dir(spark, "receipts_gold")
    gold = receipts_gold(receipts, rules)
    files.write_parquet(gold, f"{out}/gold")
    stored = spark.read.parquet(f"{out}/gold")
    files.write_parquet(
        stored.where(F.col("FOOD_TYPE") == "Non-food").select("DESCRIPTION"), f"{out}/unmatched_report"
    )
    return stored


def gold_store_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BI gold aggregate per (store, month, category), published as Parquet partitioned by month."""
    silver = load(spark, tables_dir, "silver_purchases")
    rules = load_rules(load(spark, tables_dir, "category_rules"))
    agg = store_category_month(silver.select("STORE", "PURCHASED_AT", "DS_ITEM", "VL_TOTAL"), rules)
    out = new_work_dir(spark, "gold_store_category_month")
    files.write_parquet(agg, out, partition_by=["month"])
    return spark.read.parquet(out).select("STORE", "month", "FOOD_TYPE", "line_count", "total_value")


def _table_ident(schema: str, table: str) -> str:
    return f"`{schema}`.`{table}`"


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema (database), at ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{loc}")


def reload_silver(spark: SparkSession, receipts: DataFrame, schema: str, table: str) -> tuple[DataFrame, int]:
    """Drop, recreate and load the silver table from bronze receipts; read back and count."""
    ident = _table_ident(schema, table)
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    flatten_receipts(receipts).select(*SILVER_COLUMNS).write.format("parquet").saveAsTable(ident)
    stored = spark.table(ident)
    return stored, stored.count()


def silver_overwrite_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop, recreate and reload the silver table from the bronze receipts."""
    receipts = load(spark, tables_dir, "receipts")
    schema = f"silver_{new_work_dir(spark, 'silver_reload').rsplit('-', 1)[-1]}"
    ensure_schema(spark, schema, new_work_dir(spark, "silver_db"))
    stored, count = reload_silver(spark, receipts, schema, "purchases")
    print(f"silver rows after reload: {count}")
    return stored


def append_batch(spark: SparkSession, batch: DataFrame, schema: str, table: str) -> DataFrame:
    """Append flattened receipts to ``schema.table``, creating the table when absent."""
    ident = _table_ident(schema, table)
    rows = flatten_receipts(batch).select(*SILVER_COLUMNS)
    if spark.catalog.tableExists(f"{schema}.{table}"):
        rows.write.insertInto(ident)
    else:
        rows.write.format("parquet").saveAsTable(ident)
    return spark.table(ident)


def silver_append_batch(spark: SparkSession, tables_dir: str, schema: str = "dev") -> DataFrame:
    """Append a flattened receipt batch to the existing silver table in the dev (or prod) schema."""
    silver = load(spark, tables_dir, "silver_purchases")
    receipts = load(spark, tables_dir, "receipts")
    folder = new_work_dir(spark, f"{schema}_db")
    ensure_schema(spark, schema, folder)
    # Every run has a table of its own, so that runs do not add to each other's.
    table = f"purchases_{folder.rsplit('-', 1)[-1]}"
    silver.select(*SILVER_COLUMNS).write.format("parquet").saveAsTable(_table_ident(schema, table))
    return append_batch(spark, receipts, schema, table)


def refresh_gold(spark: SparkSession, gold_path: str, batch_id: str, rows: DataFrame, rules: RuleSet | DataFrame) -> bool:
    """Label one batch and append it to gold unless that batch is already recorded.

    Each batch is written to its own folder ``batch=<id>`` (a retried batch
    overwrites only itself) and then recorded in ``_batches``; readers take
    only recorded batches, so a stop mid-write leaves no partial rows and a
    rerun adds nothing twice.  Returns True when the batch was written now.
    """
    done = completed_batches(spark, gold_path)
    if batch_id in done:
        return False
    labelled = gold_rows(rows, rules)
    labelled.write.mode("overwrite").parquet(f"{gold_path}/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(f"{gold_path}/_batches")
    return True


def completed_batches(spark: SparkSession, gold_path: str) -> set[str]:
    try:
        return {r["batch_id"] for r in spark.read.parquet(f"{gold_path}/_batches").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    batches = sorted(completed_batches(spark, gold_path))
    if not batches:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.parquet(*[f"{gold_path}/batch={b}" for b in batches]).select(*GOLD_COLUMNS)


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold covers silver plus the new receipts batch, each labelled once, restart-safe."""
    silver = load(spark, tables_dir, "silver_purchases")
    receipts = load(spark, tables_dir, "receipts")
    rules = load_rules(load(spark, tables_dir, "category_rules"))
    gold_path = new_work_dir(spark, "gold_incremental")
    refresh_gold(spark, gold_path, "silver", silver, rules)
    new_rows = flatten_receipts(receipts)
    refresh_gold(spark, gold_path, "receipts", new_rows, rules)
    refresh_gold(spark, gold_path, "receipts", new_rows, rules)
    return read_gold(spark, gold_path)


# Gold rows from bronze receipts: flattened, typed, labelled, English names.
RECEIPTS_TO_GOLD_SQL = """
WITH flat AS (""" + FLATTEN_RECEIPTS_SQL + """),
rules AS (SELECT DISTINCT priority, label, is_food, keyword FROM category_rules),
best AS (
  SELECT d.DS_ITEM, arg_min(r.label, r.priority) AS label, arg_min(r.is_food, r.priority) AS is_food
  FROM (SELECT DISTINCT DS_ITEM FROM flat WHERE DS_ITEM IS NOT NULL) d
  JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword) GROUP BY d.DS_ITEM
)
SELECT f.CD_ITEM AS CODE, f.DS_ITEM AS DESCRIPTION, f.QTDE AS QUANTITY, f.UN AS UNIT,
       f.VL_UNIT AS UNIT_PRICE, f.VL_TOTAL AS TOTAL_PRICE, f.STORE, f.PURCHASED_AT,
       coalesce(b.is_food, 'No') AS IS_FOOD, coalesce(b.label, 'Non-food') AS FOOD_TYPE
FROM flat f LEFT JOIN best b ON f.DS_ITEM = b.DS_ITEM
"""

# Silver after the reload: exactly the flattened receipts.
SILVER_OVERWRITE_RELOAD_SQL = FLATTEN_RECEIPTS_SQL

# Silver after appending the flattened receipts batch.
SILVER_APPEND_BATCH_SQL = (
    "SELECT CD_ITEM, DS_ITEM, QTDE, UN, VL_UNIT, VL_TOTAL, STORE, PURCHASED_AT FROM silver_purchases\n"
    "UNION ALL\n" + SILVER_OVERWRITE_RELOAD_SQL
)

# Gold after the refresh: silver rows and new flattened rows, each labelled once.
GOLD_INCREMENTAL_REFRESH_SQL = """
WITH allrows AS (
  SELECT DS_ITEM FROM silver_purchases
  UNION ALL
  SELECT DS_ITEM FROM (""" + SILVER_OVERWRITE_RELOAD_SQL + """)
),
rules AS (SELECT DISTINCT priority, label, is_food, keyword FROM category_rules),
best AS (
  SELECT d.DS_ITEM, arg_min(r.label, r.priority) AS label, arg_min(r.is_food, r.priority) AS is_food
  FROM (SELECT DISTINCT DS_ITEM FROM allrows WHERE DS_ITEM IS NOT NULL) d
  JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword) GROUP BY d.DS_ITEM
)
SELECT a.DS_ITEM AS DESCRIPTION, coalesce(b.is_food, 'No') AS IS_FOOD, coalesce(b.label, 'Non-food') AS FOOD_TYPE
FROM allrows a LEFT JOIN best b ON a.DS_ITEM = b.DS_ITEM
"""


def csv_gold_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows written as CSV with the lossless options, read back unchanged."""
    silver = load(spark, tables_dir, "silver_purchases")
    rules = load_rules(load(spark, tables_dir, "category_rules"))
    out = new_work_dir(spark, "gold_csv")
    files.write_csv(gold_rows(silver, rules), out)
    return files.read_csv(spark, out, GOLD_SCHEMA)


CSV_GOLD_ROUND_TRIP_SQL = SILVER_TO_GOLD_SQL
