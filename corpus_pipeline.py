"""From raw documents to packed training sequences: filter, deduplicate, pseudonymise, mix, pack.

``STAGES`` lists the steps in order; each takes ``(spark, docs, tables_dir)``
and returns a DataFrame.  :func:`run` writes every step's result as Parquet in
the shared folder and hands the written table to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, packing, pseudonyms, simhash, tokens, toxicity
from tillroll.llm.columns import unused
from tillroll.plans.common import load
from tillroll.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learnt from all labels, scores 0.7 or higher."""
    model = toxicity.fit_toxicity(docs, load(spark, tables_dir, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, score).where(F.col(score) < 0.7).drop(score)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link at two bits or fewer."""
    return simhash.keep_one_per_group(docs, width=3, max_bits=2)


def pseudonymise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.secret_key(spark))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, laid into sequences of 2,048 tokens."""
    return packing.pack(docs, tokens.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("pseudonyms", pseudonymise),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_work_dir(spark, "corpus")
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
