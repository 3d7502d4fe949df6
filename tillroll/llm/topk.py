"""Exact nearest vectors by inner product, longest vectors first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.ranges import numbered_blocks
from tillroll.plans.common import load
from tillroll.session import shared_root

#: Vectors in a block of candidates or queries: bounds what one task compares.
BLOCK = 4096
#: Candidates compared at a time within a block, between updates of the thresholds.
STRIDE = 256
#: Rotated components summed before the rest is bounded.
HEAD = 16


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best ``rows`` of one block for each query, as far as they can reach its ``threshold``.

    Rows are taken by descending length.  A query is finished once its length
    times the next row's cannot reach its threshold.  Before that, the first
    components along the leading singular directions are multiplied out and
    the others bounded by the product of their lengths (Cauchy-Schwarz); only
    pairs that may still reach the threshold are multiplied in whole numbers.
    """
    width = len(rotation)
    rows = rows.sort_values(["norm", "vec_id"], ascending=[False, True])
    x, q = _matrix(rows["vector"], width), _matrix(queries["wanted"], width)
    ids, query_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    xr, qr = x @ rotation, q @ rotation
    x_norm, q_norm = np.linalg.norm(xr, axis=1), np.linalg.norm(qr, axis=1)
    x_rest, q_rest = np.linalg.norm(xr[:, HEAD:], axis=1), np.linalg.norm(qr[:, HEAD:], axis=1)
    # Doubles hold every partial sum exactly below 2**53; beyond it, multiply as integers.
    exact = float if q_norm.max(initial=0) * x_norm.max(initial=0) < 2**52 else np.int64
    threshold = queries["threshold"].to_numpy(dtype=np.float64, na_value=-np.inf).copy()
    found = np.empty((0, 3), dtype=np.int64)  # query position, score, vec_id
    for at in range(0, len(x), STRIDE):
        part = slice(at, at + STRIDE)
        slack = 1 + 1e-9 * q_norm * x_norm[at]
        open_ = np.flatnonzero(q_norm * x_norm[at] + slack >= threshold)
        if not len(open_):
            break
        bound = qr[open_, :HEAD] @ xr[part, :HEAD].T + np.outer(q_rest[open_], x_rest[part])
        may = bound + slack[open_, None] >= threshold[open_, None]
        some = np.flatnonzero(may.any(axis=0))
        if not len(some):
            continue
        scores = (q[open_].astype(exact) @ x[part][some].astype(exact).T).astype(np.int64)
        who, which = np.nonzero((scores >= threshold[open_, None]) & (query_ids[open_, None] != ids[part][some][None, :]))
        new = np.column_stack([open_[who], scores[who, which], ids[part][some][which]])
        found = np.concatenate([found, new])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        rank = np.arange(len(found)) - first
        found = found[rank < k]
        last = found[rank[rank < k] == k - 1]
        threshold[last[:, 0]] = np.maximum(threshold[last[:, 0]], last[:, 1])
    return pd.DataFrame({"query_id": query_ids[found[:, 0]], "vec_id": found[:, 2], "score": found[:, 1]})


def _singular_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal directions by descending share of all vectors' squared length (an SVD of their table)."""

    def squares(batches):
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b["vector"], width).astype(float)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    cells = vectors.select("vector").mapInPandas(squares, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    gram = np.zeros((width, width))
    gram[cells["i"], cells["j"]] = cells["s"]
    return np.linalg.eigh((gram + gram.T) / 2)[1][:, ::-1]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest inner product per query.

    Both tables hold ``(vec_id, vector array<bigint>)`` without NULLs.  A query
    is not compared with rows of its own id; ties go to the smaller vec_id, and
    repeated rows are separate results.  Rows are dealt into blocks by
    descending length.  Every query first meets the longest block, whose
    ``k``-th score lets most later blocks be skipped; then each block of
    queries meets each block of rows in a task of its own.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))).alias("norm")
    ordered = vectors.select("vec_id", "vector", norm).repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id").checkpoint()
    width = max(ordered.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rotation = _singular_directions(ordered, width)
    rows, blocks = numbered_blocks(ordered, "block", BLOCK)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted")).checkpoint()
    asked, query_blocks = numbered_blocks(asked, "query_block", BLOCK)
    if not blocks or not query_blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def compare(questions: DataFrame, first: int, last: int) -> DataFrame:
        left = questions.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last))))
        right = rows.where(F.col("block").between(first, last)).withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        )
        keys = ["query_block", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            lambda q, r: best_in_block(q, r, rotation, k), "query_id long, vec_id long, score long"
        )

    longest = compare(asked.withColumn("threshold", F.lit(None).cast("double")), 0, 0).checkpoint()
    if blocks > 1:
        reached = longest.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("threshold"))
        rest = compare(asked.join(reached, "query_id", "left"), 1, blocks - 1)
        longest = longest.unionByName(rest)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return longest.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 1024, *others: Column) -> DataFrame:
    """``(vec_id, vector)`` and other columns, with components ``floor(scale * x)``; vectors that are NULL or hold NULL or non-finite components are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    return embeddings.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"), *others
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth vec_id."""
    vectors = whole_vectors(load(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
