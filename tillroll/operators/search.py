"""Search purchases by (product term, store term) pairs.

Three result shapes, which differ only when a row matches several pairs:

* :func:`pattern_join`: one row per (row, matching pair), pair columns added.
* :func:`search_per_pair`: the same rows without the pair columns.
* :func:`filter_any_pair`: each matching row once.

Purchases repeat few descriptions and store names, so the terms are looked up
in the distinct ones (:mod:`tillroll.operators.containment`) and the matches
joined back to the rows.  The plan is the same for any number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.matching import like_fragment_pattern
from tillroll.operators.containment import texts_with_terms
from tillroll.session import written


def _found(texts: DataFrame, text: str, pairs: DataFrame, term: str, mode: str) -> DataFrame:
    """``(text, term)`` for every lower-cased text and term of two columns that match."""
    texts, terms = texts.select(F.col(text).alias("text")), pairs.select(F.col(term).alias("term"))
    if mode == "literal":
        found = texts_with_terms(texts, terms, F.contains("text", "term"))
    elif mode == "like":
        # Of a term with wildcards, a text surely holds the longest run between them.
        longest = F.aggregate(F.split("term", "[%_]"), F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))
        like = F.like(F.col("text"), like_fragment_pattern(F.col("term")))
        found = texts_with_terms(texts, terms, F.when(F.col("term").rlike("[%_]"), like).otherwise(F.contains("text", "term")), longest)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return found.withColumnsRenamed({"text": text, "term": term})


def pair_matches(items: DataFrame, pairs: DataFrame, mode: str, text_col: str, store_col: str) -> DataFrame:
    """``(text_col, store_col, term_id, item, loja)`` for every distinct description and store, and each pair they match."""
    texts = items.select(text_col, store_col).dropna().distinct()
    texts = written(texts.withColumns({"_text": F.lower(text_col), "_store": F.lower(store_col)}), "searched_texts")
    pairs = _pairs_df(pairs).dropna(subset=["item", "loja"]).withColumns({"_item": F.lower("item"), "_loja": F.lower("loja")})
    in_text, in_store = _found(texts, "_text", pairs, "_item", mode), _found(texts, "_store", pairs, "_loja", mode)
    return texts.join(in_text, "_text").join(pairs, "_item").join(in_store, ["_store", "_loja"]).select(
        text_col, store_col, "term_id", "item", "loja"
    )


def _pairs_df(pairs: DataFrame) -> DataFrame:
    if "term_id" in pairs.columns:
        return pairs.select("term_id", "item", "loja")
    return pairs.select(F.lit(None).cast("bigint").alias("term_id"), "item", "loja")


def pattern_join(
    items: DataFrame,
    pairs: DataFrame,
    mode: str = "like",
    text_col: str = "DS_ITEM",
    store_col: str = "STORE",
) -> DataFrame:
    """One row per (item row, matching pair): item columns + term_id, item, loja.

    ``items`` is read twice, first only its two searched columns.
    """
    matches = written(pair_matches(items, pairs, mode, text_col, store_col), "pair_matches")
    return items.join(matches, [text_col, store_col]).select(*items.columns, "term_id", "item", "loja")


def search_per_pair(items: DataFrame, pairs: DataFrame, mode: str = "like") -> DataFrame:
    """Rows matching each pair, concatenated: a row matching k pairs appears k times."""
    return pattern_join(items, pairs, mode).select(*items.columns)


def filter_any_pair(
    items: DataFrame,
    pairs: DataFrame,
    mode: str = "like",
    text_col: str = "DS_ITEM",
    store_col: str = "STORE",
) -> DataFrame:
    """Rows matching at least one pair, each once (repeated rows stay repeated)."""
    matches = pair_matches(items, pairs, mode, text_col, store_col).select(text_col, store_col).distinct()
    return items.join(written(matches, "pair_matches"), [text_col, store_col], "left_semi").select(*items.columns)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view and answer ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Pair search as SQL text: ``matches`` says which pairs each description and store match.
PAIR_SEARCH_SQL = """
SELECT s.CD_ITEM, s.DS_ITEM, s.QTDE, s.UN, s.VL_UNIT, s.VL_TOTAL, s.STORE, s.PURCHASED_AT, m.term_id, m.item, m.loja
FROM purchases s JOIN matches m ON s.DS_ITEM = m.DS_ITEM AND s.STORE = m.STORE
"""


def pair_search_sql(spark: SparkSession, purchases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair search answered from SQL text over named views."""
    matches = written(pair_matches(purchases, pairs, "like", "DS_ITEM", "STORE"), "pair_matches")
    return sql_over_views(spark, {"purchases": purchases, "matches": matches}, PAIR_SEARCH_SQL)
