"""SimHash near-duplicate groups, found through tables of distances to reference fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import unused
from tillroll.operators.components import connected_components
from tillroll.plans.common import load
from tillroll.session import shared_root

#: Reference fingerprints whose distances make up the pivot table (signed 64-bit).
REFERENCES = 8
BITS = 64


def fingerprint_of(text: str | None, width: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  Each run of
    ``width`` words counts as often as it occurs (a shorter text is one run).
    A bit is set if more than half of the runs' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[min(width, len(words)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """Column form of :func:`fingerprint_of`."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return fingerprints(text)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_bits`` bits apart, ``a < b``.

    Every fingerprint carries its distances to fixed reference fingerprints.
    By the triangle inequality, two fingerprints whose distances to any one
    reference differ by more than ``max_bits`` cannot be linked; only pairs
    that pass on all references are compared bit by bit.  Pairs meet through
    the bits that a link must leave alone: of ``max_bits + 2`` blocks of bits,
    two at least are equal, so each fingerprint is keyed once per pair of
    blocks.  Distinct fingerprints have a bounded number of neighbours
    (2,080 within two bits), so links grow with the fingerprints, not with the
    square of a group.
    """
    references = np.random.default_rng(64).integers(-(2**63), 2**63, REFERENCES, dtype=np.int64)
    table = prints.select(
        "fp", *[_distance(F.col("fp"), F.lit(int(r))).cast("byte").alias(f"d{i}") for i, r in enumerate(references)]
    )
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [sum(1 << i for i in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    keys = [
        F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(_signed(x | y))).alias("bits"))
        for n, (x, y) in enumerate(combinations(masks, 2))
    ]
    keyed = table.withColumn("key", F.explode(F.array(*keys)))
    keyed = keyed.select(F.col("key.n").alias("n"), F.col("key.bits").alias("bits"), *table.columns)
    x, y = keyed.alias("x"), keyed.alias("y")
    near = reduce(and_, [F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) <= max_bits for i in range(REFERENCES)])
    return (
        x.join(y, (F.col("x.n") == F.col("y.n")) & (F.col("x.bits") == F.col("y.bits")) & (F.col("x.fp") < F.col("y.fp")) & near)
        .where(_distance(F.col("x.fp"), F.col("y.fp")) <= max_bits)
        .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
        .distinct()
    )


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fp, component_id, keeper_hash)`` for every row of ``docs (doc_id, text)``.

    Fingerprints link at ``max_bits`` or fewer differing bits and links chain.
    ``component_id`` is the smallest doc_id of the group; ``keeper_hash`` is
    the text hash of the document that stands for the group (of rows that
    repeat the smallest doc_id, the one with the smallest hash).  NULL and
    empty texts have fingerprint 0 and link like any other; a NULL doc_id
    names a group only if it has no other.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), width).alias("fp")
    ).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("keeper")
    prints = rows.groupBy("fp").agg(first).checkpoint()
    members = connected_components(fingerprint_links(prints.select("fp"), max_bits))
    grouped = prints.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    keepers = grouped.groupBy("component").agg(F.min("keeper").alias("keeper"))
    named = grouped.drop("keeper").join(keepers, "component").select(
        "fp", F.col("keeper.doc_id").alias("component_id"), F.col("keeper.text_hash").alias("keeper_hash")
    )
    return rows.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "keeper_hash")


def keep_one_per_group(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group, all columns kept."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), width, max_bits)
    keepers = groups.select(
        F.col("component_id").alias("keeper_id"), F.col("keeper_hash")
    ).distinct()
    text_hash = unused(docs, "text_hash")
    rows = docs.withColumn(text_hash, F.xxhash64("text"))
    kept = rows.join(
        keepers, rows["doc_id"].eqNullSafe(keepers["keeper_id"]) & (rows[text_hash] == keepers["keeper_hash"]), "left_semi"
    )
    return kept.dropDuplicates(["doc_id", text_hash]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id its near copies reach."""
    groups = near_duplicate_groups(load(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
