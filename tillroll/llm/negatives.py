"""Hard negatives for contrastive training: near vectors of another label, found with an R-tree over blocks of rows."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ranges import numbered_blocks
from tillroll.session import shared_root

#: Rows that one tree holds, rows of a leaf, children of a node, and anchors that search a tree together.
BLOCK, LEAF, CHILDREN, ANCHORS = 16384, 128, 8, 1024
#: Boxes of blocks that are compared with a block of anchors at a time.
PAGE = 1024


class Shape(NamedTuple):
    """Components of a vector and the type that holds every score exactly: doubles if all are below 2**52, else integers."""

    width: int
    kind: type

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as rows; shorter ones end in zeros."""
        out = np.zeros((len(vectors), self.width), self.kind)
        for i, v in enumerate(vectors):
            out[i, : len(v)] = v
        return out


def intervals(q: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with anything in each box, coordinate by coordinate."""
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def tile_order(x: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Sort-tile-recursive order: slabs along the widest coordinate, in each slabs along the next, down to leaves."""
    axes = np.argsort(-x.var(axis=0))[:3] if len(x) else []

    def tile(rows: np.ndarray, axes) -> list[np.ndarray]:
        if not len(axes) or len(rows) <= leaf:
            return [rows]
        rows = rows[np.argsort(x[rows, axes[0]], kind="stable")]
        leaves = -(-len(rows) // leaf)
        slab = leaf * -(-leaves // max(1, round(leaves ** (1 / len(axes)))))
        return [part for i in range(0, len(rows), slab) for part in tile(rows[i : i + slab], axes[1:])]

    return np.concatenate(tile(np.arange(len(x)), axes))


class Tree:
    """R-tree over one block: levels of bounding boxes, leaves first, each node above up to ``CHILDREN`` neighbours."""

    def __init__(self, rows: pd.DataFrame, shape: Shape):
        x = shape.matrix(rows["vector"])
        order = tile_order(x)
        self.x = x[order]
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        starts = np.arange(0, len(order), LEAF)
        self.levels = [(np.minimum.reduceat(self.x, starts), np.maximum.reduceat(self.x, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), CHILDREN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, q: np.ndarray, own_id: int, label, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> list[list[tuple]]:
        """For each score window the ``k`` best ``(-score, vec_id)`` in it, from rows of the same or of other labels.

        The queue gives the box with the greatest possible score first.  A box
        is skipped if its interval misses every window; the search ends when
        no box left can reach a window's lower end, which rises to its
        ``k``-th score as soon as there is one.
        """
        low = low.copy()
        found = [[] for _ in low]
        bounds = [intervals(q[None, :], *boxes) for boxes in self.levels]
        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0, 0], top, 0)]
        while queue:
            greatest, level, node = heapq.heappop(queue)
            if -greatest < low.min():
                break
            if not ((-greatest >= low) & (bounds[level][0][0, node] <= high)).any():
                continue
            if level:
                for child in range(node * CHILDREN, min((node + 1) * CHILDREN, len(self.levels[level - 1][0]))):
                    heapq.heappush(queue, (-bounds[level - 1][1][0, child], level - 1, child))
                continue
            leaf = slice(node * LEAF, (node + 1) * LEAF)
            ids = self.ids[leaf]
            fits = (self.labels[leaf] == label) == same
            if same:
                fits &= ids != own_id
            scores, ids = (self.x[leaf] @ q)[fits], ids[fits]
            for w in range(len(low)):
                new = np.flatnonzero((scores >= low[w]) & (scores <= high[w]))
                if len(new):
                    found[w] = heapq.nsmallest(k, [*found[w], *zip((-scores[new]).tolist(), ids[new].tolist())])
                    if len(found[w]) == k:
                        low[w] = max(low[w], -found[w][-1][0])
        return found


def _boxes(shape: Shape):
    """Bounding boxes of blocks; one that goes on in another batch or partition has several."""

    def boxes(batches):
        for batch in batches:
            for block, own in batch.groupby("block"):
                x = shape.matrix(own["vector"]).astype(np.int64)
                yield pd.DataFrame({
                    "block": [block], "least": [x.min(axis=0)], "greatest": [x.max(axis=0)],
                    "first_label": [own["label"].min()], "last_label": [own["label"].max()],
                })

    return boxes


def _search(rows: DataFrame, boxes: DataFrame, blocks: int, asked: DataFrame, asked_blocks: int, shape: Shape, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for every ``(anchor_id, window)`` of ``asked`` whose score lies from ``low`` to ``high``.

    Boxes of whole blocks are compared first, so a block of rows is only sent
    to the anchors that it can matter to.  Each block of anchors meets its
    most promising block before all others; the scores found there are the
    least that the others must reach.
    """
    pages = F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // PAGE)))
    paged = boxes.withColumn("page", F.floor(F.col("block") / PAGE).cast("int")).withColumn(
        "anchor_block", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)))
    )

    def reachable(anchors: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(boxes):
            return pd.DataFrame({"anchor_block": [], "block": [], "leads": []})
        least, greatest = intervals(*map(shape.matrix, (anchors["wanted"], boxes["least"], boxes["greatest"])))
        label, first, last = anchors["label"].to_numpy()[:, None], boxes["first_label"].to_numpy(), boxes["last_label"].to_numpy()
        fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
        fits &= (greatest >= anchors["low"].to_numpy()[:, None]) & (least <= anchors["high"].to_numpy()[:, None])
        leads = np.bincount(np.where(fits, greatest, -np.inf).argmax(axis=1), minlength=len(boxes))
        some = fits.any(axis=0)
        return pd.DataFrame({"anchor_block": anchors["anchor_block"].iloc[0], "block": boxes["block"][some], "leads": leads[some]})

    def pairs(asked: DataFrame) -> DataFrame:
        found = asked.withColumn("page", pages).groupBy("anchor_block", "page").cogroup(paged.groupBy("anchor_block", "page")).applyInPandas(
            reachable, "anchor_block int, block int, leads long"
        )
        return found.groupBy("anchor_block", "block").agg(F.max("leads").alias("leads")).checkpoint()

    def best(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            tree = Tree(rows, shape)
            for anchor_id, own in anchors.groupby("anchor_id"):
                q = shape.matrix(own["wanted"].iloc[:1])[0]
                found = tree.search(q, anchor_id, own["label"].iloc[0], same, own["low"].to_numpy(), own["high"].to_numpy(), k)
                out += [(anchor_id, w, i, int(-score)) for w, rows in zip(own["window"], found) for score, i in rows]
        return pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

    def compare(asked: DataFrame, pairs: DataFrame) -> DataFrame:
        keys = ["anchor_block", "block"]
        wanted = pairs.select(*(F.col(c).alias(c) for c in keys))  # columns of its own, so both sides can be told apart
        left, right = asked.join(pairs.select(*keys), "anchor_block"), rows.join(wanted, "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "anchor_id long, window long, vec_id long, score long")

    first = pairs(asked).groupBy("anchor_block").agg(F.max_by("block", F.struct("leads", "block")).alias("block")).checkpoint()
    found = compare(asked, first).checkpoint()
    if blocks > 1:
        reached = found.groupBy("anchor_id", "window").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("reached"))
        asked = asked.join(reached, ["anchor_id", "window"], "left").withColumn("low", F.greatest("low", "reached")).drop("reached").checkpoint()
        found = found.unionByName(compare(asked, pairs(asked).drop("leads").join(first, ["anchor_block", "block"], "left_anti")))
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its own nearest rows do.

    ``vectors`` holds ``(vec_id, label, vector array<bigint>)`` without NULLs,
    ``anchors`` the vec_ids to ask for.  The score is the inner product;
    higher scores come first, ties by smaller vec_id.  The first ``positives``
    other rows of the anchor's label are its positives.  For each, the first
    ``negatives`` rows of other labels whose score is between the two
    percentages of the positive's are returned as ``(anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score)``.  Of several rows
    that share an anchor's id, the one with the smallest label and vector asks.

    Rows are packed sort-tile-recursively: by label, slabs of equal size along
    the coordinate that varies most, and runs along the next one; each run is
    a block with an R-tree of its own.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spread = vectors.select(F.posexplode("vector")).groupBy("pos").agg(
        F.var_pop("col").alias("v"), F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("col").cast("double"))).alias("most")
    )
    axes = spread.orderBy(F.desc("v"), "pos").collect()  # one row per coordinate
    if not axes:
        return empty
    shape = Shape(max(r["pos"] for r in axes) + 1, float if sum(r["most"] ** 2 for r in axes) < 2**52 else np.int64)
    first, second = axes[0]["pos"], axes[min(1, len(axes) - 1)]["pos"]
    slabs = round((max(r["n"] for r in axes) / BLOCK) ** 0.5)
    tiled = vectors.select("vec_id", "label", "vector", F.coalesce(F.get("vector", F.lit(first)), F.lit(0)).cast("double").alias("along"))
    if slabs > 1:
        tiled = QuantileDiscretizer(numBuckets=slabs, inputCol="along", outputCol="slab").fit(tiled).transform(tiled)
    else:
        tiled = tiled.withColumn("slab", F.lit(0.0))
    order = ["label", "slab", F.get("vector", F.lit(second)), "vec_id"]
    ordered = tiled.drop("along").repartitionByRange(*order).sortWithinPartitions(*order).drop("slab").checkpoint()
    rows, blocks = numbered_blocks(ordered, "block", BLOCK)
    boxes = rows.mapInPandas(_boxes(shape), "block int, least array<long>, greatest array<long>, first_label long, last_label long").checkpoint()

    asked = ordered.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
    asked = asked.select(F.col("vec_id").alias("anchor_id"), "r.label", F.col("r.vector").alias("wanted")).orderBy("label", "anchor_id").checkpoint()
    asked, asked_blocks = numbered_blocks(asked, "anchor_block", ANCHORS)
    if not asked_blocks:
        return empty
    asked = asked.checkpoint()
    every = asked.select("*", F.lit(0).cast("long").alias("window"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    own = _search(rows, boxes, blocks, every, asked_blocks, shape, positives, same=True)
    own = own.groupBy("anchor_id", F.col("vec_id").alias("window")).agg(F.max("score").alias("positive_score")).checkpoint()

    # Whole scores between the percentages; none are if the positive's score is below 0.
    windows = own.where("positive_score >= 0").selectExpr(
        "anchor_id", "window", f"(positive_score * {percent[0]} + 99) div 100 AS low", f"positive_score * {percent[1]} div 100 AS high"
    )
    found = _search(rows, boxes, blocks, asked.join(windows, "anchor_id").checkpoint(), asked_blocks, shape, negatives, same=False)
    return found.join(own, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
