"""Operators that return the rows they were given keep columns named like their own working columns."""

from pyspark.sql import functions as F

from tillroll.llm import pseudonyms, simhash, toxicity

NAMES = ["ratio", "text_key", "text_hash", "keeper_hash", "found", "pseudonyms", "component"]


def _docs(spark):
    # Made-up texts, the second with a made-up address.
    texts = ["a plain text about the weather", "write to jane@example.com", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return rows.select("*", *[F.lit(name).alias(name) for name in NAMES])


def test_columns_with_clashing_names_stay(spark):
    docs = _docs(spark)
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    results = [
        pseudonyms.with_pseudonyms(docs, "a key"),
        simhash.keep_one_per_group(docs),
        toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels), "_toxicity").drop("_toxicity"),
    ]
    for result in results:
        assert result.columns == docs.columns
        kept = result.collect()
        assert len(kept) >= 3 and all(r[name] == name for r in kept for name in NAMES)
