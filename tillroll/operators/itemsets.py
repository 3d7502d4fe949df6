"""Closed frequent sets: items found together often, each set as large as its support allows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root

#: Cells of the table (distinct sets times items) that one task mines; larger groups are divided first.
CELLS = 5_000_000


def closed_sets(held: np.ndarray, weight: np.ndarray, minimum: int) -> Iterator[tuple[np.ndarray, int]]:
    """Every closed set of columns and its support, in a table of rows that each count ``weight`` times.

    Starting from the columns that all rows share, a set grows by one column
    and whatever else all its rows then share.  If that brings in a column
    before the added one, the set is reached elsewhere and left out here, so
    none comes up twice.
    """
    held = held.astype(float)
    shared = held.all(axis=0)
    if len(held):
        yield np.flatnonzero(shared), int(weight.sum())
    open_ = [(np.arange(len(held)), shared, -1)]
    while open_:
        rows, shared, core = open_.pop()
        support = weight[rows] @ held[rows]
        for j in np.flatnonzero((support >= minimum) & ~shared):
            if j <= core:
                continue
            own = rows[held[rows, j] > 0]
            grown = held[own].all(axis=0)
            if (grown[:j] == shared[:j]).all():
                yield np.flatnonzero(grown), int(support[j])
                open_.append((own, grown, j))


def _mine(minimum: int):
    """Closed sets of one group: its own items and closed sets of the commoner items beside them."""

    def mine(group: pd.DataFrame) -> pd.DataFrame:
        prefix, rests = list(group["prefix"].iloc[0]), group["rest"].tolist()
        items = np.unique(np.concatenate(rests)).astype(int)
        held = np.zeros((len(rests), len(items)), bool)
        for i, rest in enumerate(rests):
            held[i, np.searchsorted(items, rest)] = True
        found = [(prefix + items[c].tolist(), n, len(prefix)) for c, n in closed_sets(held, group["weight"].to_numpy(), minimum)]
        return pd.DataFrame(found, columns=["ranks", "support", "fixed"])

    return mine


def _projected(groups: DataFrame) -> DataFrame:
    """Each set once for every item in it: that item joins ``prefix``, the commoner ones stay in ``rest``; equal rows are added up."""
    item = F.posexplode("rest").alias("at", "item")
    return groups.select("prefix", "rest", "weight", item).groupBy(
        F.array_append("prefix", F.col("item")).alias("prefix"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
    ).agg(F.sum("weight").alias("weight"))


def closed_itemsets(sets: DataFrame, minimum: int) -> DataFrame:
    """``(items, size, support)``: sets contained in at least ``minimum`` rows of ``sets`` that no further item leaves with the same support.

    ``sets`` has one column ``codes`` of distinct strings.  Items are ranked
    from the rarest to the commonest, and sets are grouped by their rarest
    item, keeping only commoner ones.  Rows of a common item thus become equal
    and are counted instead of sent; a group that is still too large for one
    task is divided again by its next item.  Each task finds the sets that are
    closed among its group's items.  Such a set isn't closed among all items
    if another found set has one item more, of those its group is divided by,
    and the same support.
    """
    spark = sets.sparkSession
    shared_root(spark)
    # Rows get their number before they are exploded, so all items of a set share it.
    numbered = sets.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode("codes").alias("code"))
    common = numbered.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= minimum)
    # Few items can be in so many rows: at most the mean size of a set divided by the least share.
    ranked = common.select("code", F.row_number().over(Window.orderBy("n", "code")).alias("rank")).checkpoint()
    whole = numbered.join(ranked, "code").groupBy("row").agg(F.array_sort(F.collect_list("rank")).alias("rest"))
    groups = whole.groupBy("rest").agg(F.count(F.lit(1)).alias("weight")).withColumn("prefix", F.array().cast("array<int>"))

    items, found, large = ranked.count(), [], True
    while large:
        groups = _projected(groups).checkpoint()
        cells = F.count(F.lit(1)) * (items - F.element_at(F.col("prefix"), -1))
        sizes = groups.groupBy("prefix").agg(F.sum("weight").alias("support"), (cells > CELLS).alias("large"))
        sizes = sizes.where(F.col("support") >= minimum).checkpoint()
        small = groups.join(sizes.where("not large").select("prefix"), "prefix", "left_semi")
        found.append(small.groupBy("prefix").applyInPandas(_mine(minimum), "ranks array<int>, support long, fixed int"))
        found.append(sizes.where("large").select(F.col("prefix").alias("ranks"), "support", F.size("prefix").alias("fixed")))
        groups = groups.join(sizes.where("large").select("prefix"), "prefix", "left_semi")
        large = not sizes.where("large").isEmpty()
    found = reduce(DataFrame.unionByName, found).checkpoint()

    one_less = found.select(F.explode(F.slice("ranks", 1, F.col("fixed"))).alias("item"), "ranks", "support").select(
        F.array_remove("ranks", F.col("item")).alias("ranks"), "support"
    )
    closed = found.join(one_less, ["ranks", "support"], "left_anti")
    named = closed.select("ranks", "support", F.explode("ranks").alias("rank")).join(ranked, "rank")
    return named.groupBy("ranks", "support").agg(F.array_sort(F.collect_list("code")).alias("items")).select(
        "items", F.size("items").alias("size"), "support"
    )
