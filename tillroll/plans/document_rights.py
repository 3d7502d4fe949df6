"""Whether documents may be used as their sources are registered for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.common import load


def one_spaced(text: Column) -> Column:
    """Lower case, with each run of spaces, tabs and line breaks as one space."""
    return F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " ")


def conflicts(documents: DataFrame, licence_terms: DataFrame, source_uses: DataFrame) -> DataFrame:
    """``(doc_id, source, licence, forbidden_use)`` where a text states a licence that forbids a use of its source.

    ``licence_terms (licence, phrase, forbidden_use)`` says how texts state a
    licence, ``source_uses (source, use)`` what a source is registered for.
    Only phrases that can matter for a source are looked for in its texts, and
    all in one pass: the table of phrases has one row per source, so that it
    goes to the texts and they are not shuffled.  Blank phrases and NULLs never
    match.
    """
    terms = licence_terms.withColumn("phrase", one_spaced(F.col("phrase"))).where(F.trim("phrase") != "")
    matter = source_uses.join(terms, F.col("use") == F.col("forbidden_use"))
    per_source = matter.groupBy("source").agg(F.collect_set(F.struct("phrase", "licence", "forbidden_use")).alias("terms"))
    texts = documents.select("doc_id", "source", one_spaced(F.col("text")).alias("text")).join(per_source, "source")
    stated = F.filter("terms", lambda t: F.contains(F.col("text"), t["phrase"]))
    found = F.array_distinct(F.transform(stated, lambda t: F.struct(t["licence"].alias("licence"), t["forbidden_use"].alias("forbidden_use"))))
    return texts.select("doc_id", "source", F.explode(found).alias("c")).select("doc_id", "source", "c.*")


def licence_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose licence forbids a use that their source is registered for."""
    return conflicts(*(load(spark, tables_dir, name) for name in ("documents", "licence_terms", "source_uses")))


# Cross-check SQL: every phrase tested on every text of the sources it matters for.
LICENCE_CONFLICTS_SQL = r"""
WITH d AS (SELECT doc_id, source, regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g') AS body FROM documents),
t AS (SELECT licence, forbidden_use, regexp_replace(lower(phrase), '[ \t\r\n]+', ' ', 'g') AS phrase FROM licence_terms)
SELECT DISTINCT d.doc_id, d.source, t.licence, t.forbidden_use
FROM d JOIN source_uses u ON u.source = d.source JOIN t ON t.forbidden_use = u.use
WHERE trim(t.phrase) <> '' AND contains(d.body, t.phrase)
"""
