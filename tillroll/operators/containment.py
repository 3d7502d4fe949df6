"""Which of many terms stand in which of many texts, without testing every term on every text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of the pieces that texts and terms are compared by.
PIECE = 3


def _pieces(text: str, length: Column) -> Column:
    """Distinct substrings of a column with the given length; empty where the text is shorter."""
    count = F.length(text) - length + 1
    cut = F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(F.col(text), i, length))
    return F.array_distinct(F.when(count > 0, cut).otherwise(F.array().cast("array<string>")))


def texts_with_terms(texts: DataFrame, terms: DataFrame, test: Column, literal: Column | None = None) -> DataFrame:
    """``(text, term)`` for every distinct text and term that pass ``test``, a condition on those two columns.

    ``texts`` has a column ``text``, ``terms`` a column ``term``; NULLs and
    repeats are left out.  A text that passes must contain ``literal``, an
    expression of ``term`` (by default the term itself).  Each term is looked
    up by one of its pieces of three letters, the one with the least hash, so
    that terms which begin alike are spread out; only texts with that piece
    are tested.  An empty literal is in every text.
    """
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    terms = terms.select("term").where(F.col("term").isNotNull()).distinct().withColumn("literal", F.col("term") if literal is None else literal)
    size = F.least(F.length("literal"), F.lit(PIECE))
    sizes = [r["size"] for r in terms.select(size.alias("size")).distinct().collect()]  # at most 0 to PIECE
    pieces = F.flatten(F.array(*(_pieces("text", F.lit(n)) for n in sizes or [PIECE])))
    by_hash = F.array_min(F.transform(_pieces("literal", size), lambda p: F.struct(F.xxhash64(p).alias("hash"), p.alias("piece"))))
    return texts.select("text", F.explode(pieces).alias("piece")).join(terms.select("term", by_hash["piece"].alias("piece")), "piece").where(test).select("text", "term")
