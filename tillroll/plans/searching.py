"""Pair-search queries over the silver table and the saved search pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.categorize import categorize, load_rules
from tillroll.operators.search import (
    filter_any_pair,
    pair_search_sql,
    pattern_join,
    search_per_pair,
)
from tillroll.plans.common import load
from tillroll.sources import jdbc
from tillroll.schemas import SILVER_COLUMNS

# Cross-check SQL: (silver row, pair) matches with LIKE semantics.
PAIR_MATCHES_CTE = """
matches AS (
  SELECT s.*, p.term_id, p.item, p.loja
  FROM silver_purchases s JOIN search_terms p
    ON s.DS_ITEM IS NOT NULL AND s.STORE IS NOT NULL AND p.item IS NOT NULL AND p.loja IS NOT NULL
   AND lower(s.DS_ITEM) LIKE '%' || lower(p.item) || '%'
   AND lower(s.STORE) LIKE '%' || lower(p.loja) || '%'
)
"""


def purchase_pair_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver purchases matching (product, store) pairs, from SQL text over named views."""
    silver = load(spark, tables_dir, "silver_purchases")
    pairs = load(spark, tables_dir, "search_terms")
    return pair_search_sql(spark, silver, pairs)


PURCHASE_PAIR_SEARCH_SQL = f"""
WITH {PAIR_MATCHES_CTE}
SELECT * FROM matches
"""


def purchase_pair_search_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair search where terms are plain substrings ('%' and '_' are ordinary)."""
    silver = load(spark, tables_dir, "silver_purchases")
    pairs = load(spark, tables_dir, "search_terms")
    return pattern_join(silver, pairs, mode="literal")


PURCHASE_PAIR_SEARCH_LITERAL_SQL = """
SELECT s.*, p.term_id, p.item, p.loja
FROM silver_purchases s JOIN search_terms p
  ON s.DS_ITEM IS NOT NULL AND s.STORE IS NOT NULL AND p.item IS NOT NULL AND p.loja IS NOT NULL
 AND contains(lower(s.DS_ITEM), lower(p.item)) AND contains(lower(s.STORE), lower(p.loja))
"""


def match_counts(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair: matching lines and distinct matching descriptions (0 when none).

    Lines are first counted per distinct (description, store), so each
    combination is matched against the pairs once.
    """
    per_text = silver.groupBy("DS_ITEM", "STORE").agg(F.count(F.lit(1)).alias("_n"))
    matched = pattern_join(per_text, pairs)
    per_desc = matched.groupBy("term_id", "DS_ITEM").agg(F.sum("_n").alias("n"))
    per_pair = per_desc.groupBy("term_id").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("distinct_descriptions")
    )
    return pairs.select("term_id").join(per_pair, "term_id", "left").select(
        "term_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("distinct_descriptions", F.lit(0)).cast("bigint").alias("distinct_descriptions"),
    )


def pair_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every saved pair, how many silver lines and distinct descriptions it matches."""
    return match_counts(load(spark, tables_dir, "silver_purchases"), load(spark, tables_dir, "search_terms"))


PAIR_MATCH_COUNTS_SQL = f"""
WITH {PAIR_MATCHES_CTE}
SELECT t.term_id, count(m.term_id) AS line_count, count(DISTINCT m.DS_ITEM) AS distinct_descriptions
FROM search_terms t LEFT JOIN matches m ON t.term_id = m.term_id
GROUP BY t.term_id
"""


def categorized_matches(silver: DataFrame, pairs: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Pair-search matches broken down by food category: lines and spend."""
    per_text = silver.groupBy("DS_ITEM", "STORE").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("VL_TOTAL").alias("_v")
    )
    matched = pattern_join(per_text, pairs)
    labelled = categorize(matched, load_rules(rules_df))
    return labelled.groupBy("term_id", "FOOD_TYPE").agg(
        F.sum("_n").cast("bigint").alias("line_count"), F.sum("_v").alias("total_value")
    )


def categorized_search_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and spend per (search pair, food category) of the pair-search matches."""
    return categorized_matches(
        load(spark, tables_dir, "silver_purchases"),
        load(spark, tables_dir, "search_terms"),
        load(spark, tables_dir, "category_rules"),
    )


def validate_terms(pairs: DataFrame) -> DataFrame:
    """Flags for missing, empty, padded, wildcard-bearing, quoted and repeated terms."""
    item, loja = F.col("item"), F.col("loja")

    def either(test):
        return F.coalesce(test(item), F.lit(False)) | F.coalesce(test(loja), F.lit(False))

    repeats = Window.partitionBy("item", "loja")
    return pairs.select(
        "term_id",
        "item",
        "loja",
        (item.isNull() | loja.isNull()).alias("has_null"),
        either(lambda c: c == F.lit("")).alias("has_empty"),
        either(lambda c: c.rlike(r"^\s|\s$")).alias("has_padding"),
        either(lambda c: c.contains("%") | c.contains("_")).alias("has_wildcard"),
        either(lambda c: c.contains("'")).alias("has_quote"),
        (F.count(F.lit(1)).over(repeats) > 1).alias("is_repeat"),
    )


def search_terms_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search pairs with flags for problems to fix before they are used."""
    return validate_terms(load(spark, tables_dir, "search_terms"))


SEARCH_TERMS_VALIDATION_SQL = r"""
SELECT term_id, item, loja,
  item IS NULL OR loja IS NULL AS has_null,
  coalesce(item = '', false) OR coalesce(loja = '', false) AS has_empty,
  coalesce(regexp_matches(item, '^\s|\s$'), false) OR coalesce(regexp_matches(loja, '^\s|\s$'), false) AS has_padding,
  coalesce(item LIKE '%\%%' ESCAPE '\' OR item LIKE '%\_%' ESCAPE '\', false)
    OR coalesce(loja LIKE '%\%%' ESCAPE '\' OR loja LIKE '%\_%' ESCAPE '\', false) AS has_wildcard,
  coalesce(contains(item, ''''), false) OR coalesce(contains(loja, ''''), false) AS has_quote,
  count(*) OVER (PARTITION BY item, loja) > 1 AS is_repeat
FROM search_terms
"""


def purchase_search_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows matching each pair, one query per pair, results concatenated.

    When the session names a database (``spark.tillroll.jdbc.url``), silver
    is stored there and each pair becomes its own database query, run as one
    partition each.  Otherwise the same search runs in Spark.
    """
    silver = load(spark, tables_dir, "silver_purchases")
    pairs = load(spark, tables_dir, "search_terms")
    conn = jdbc.connection_from_session(spark)
    if conn is None:
        return search_per_pair(silver, pairs)
    table = jdbc.unique_table_name("silver_purchases")
    jdbc.overwrite_table(silver, conn, table)
    return jdbc.predicate_scan(spark, conn, table, pairs).select(*SILVER_COLUMNS)


PURCHASE_SEARCH_PER_PAIR_SQL = f"""
WITH {PAIR_MATCHES_CTE}
SELECT {', '.join(SILVER_COLUMNS)} FROM matches
"""


def purchase_search_any_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows matching at least one pair, each once, from one ORed query.

    With a configured database the ORed predicate runs inside it as a single
    derived-table query; otherwise Spark evaluates it as a filter.
    """
    silver = load(spark, tables_dir, "silver_purchases")
    pairs = load(spark, tables_dir, "search_terms")
    conn = jdbc.connection_from_session(spark)
    if conn is None:
        return filter_any_pair(silver, pairs)
    table = jdbc.unique_table_name("silver_purchases")
    jdbc.overwrite_table(silver, conn, table)
    return jdbc.pushdown_scan(spark, conn, table, pairs).select(*SILVER_COLUMNS)


PURCHASE_SEARCH_ANY_PAIR_SQL = """
SELECT s.* FROM silver_purchases s
WHERE s.DS_ITEM IS NOT NULL AND s.STORE IS NOT NULL AND EXISTS (
  SELECT 1 FROM search_terms p
  WHERE p.item IS NOT NULL AND p.loja IS NOT NULL
    AND lower(s.DS_ITEM) LIKE '%' || lower(p.item) || '%'
    AND lower(s.STORE) LIKE '%' || lower(p.loja) || '%')
"""


CATEGORIZED_SEARCH_MATCHES_SQL = """
WITH rules AS (SELECT DISTINCT priority, label, keyword FROM category_rules),
best AS (
  SELECT d.DS_ITEM, arg_min(r.label, r.priority) AS label
  FROM (SELECT DISTINCT DS_ITEM FROM silver_purchases WHERE DS_ITEM IS NOT NULL) d
  JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword) GROUP BY d.DS_ITEM
),
""" + PAIR_MATCHES_CTE.strip() + """
SELECT m.term_id, coalesce(b.label, 'Non-food') AS FOOD_TYPE, count(*) AS line_count,
       sum(m.VL_TOTAL) AS total_value
FROM matches m LEFT JOIN best b ON m.DS_ITEM = b.DS_ITEM
GROUP BY 1, 2
"""
