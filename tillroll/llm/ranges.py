"""Running totals over groups of any size, and blocks of neighbouring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_start(rows: DataFrame, group: str, order: str, amount: str, stripes: int = 4096) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows before this one in its group.

    Rows are ordered by the 64-bit hash ``order``; ties may fall either way.
    Each group is cut into ``stripes`` ranges of that hash, so a group that
    holds most of the table is still summed by many tasks; only the stripe
    totals, at most ``stripes`` rows a group, are summed in one place.
    ``rows`` is read twice and should be a written table.  ``group`` must not
    be NULL.
    """
    width = 2**64 // stripes
    striped = rows.withColumn("stripe", F.floor(F.col(order) / F.lit(float(width))).cast("int"))
    before = Window.partitionBy(group).orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    totals = striped.groupBy(group, "stripe").agg(F.sum(amount).alias("in_stripe")).select(
        group, "stripe", F.coalesce(F.sum("in_stripe").over(before), F.lit(0)).alias("stripe_start")
    )
    within = Window.partitionBy(group, "stripe").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        striped.join(totals, [group, "stripe"])
        .withColumn("start", F.col("stripe_start") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("stripe", "stripe_start")
    )


def numbered_blocks(table: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Number the rows of a written table into blocks of ``size`` neighbours, however it is partitioned; the table and the number of blocks."""
    place = F.monotonically_increasing_id()
    numbered = table.withColumn("place", place).withColumn("part", F.shiftright("place", 33))
    sizes = sorted(map(tuple, numbered.groupBy("part").count().collect()))
    rows_before, starts = 0, []
    for part, n in sizes:
        starts.append((part, rows_before))
        rows_before += n
    starts = table.sparkSession.createDataFrame(starts, "part long, rows_before long")
    row = F.col("rows_before") + F.col("place").bitwiseAND(F.lit(2**33 - 1))
    # One row per partition of the table.
    numbered = numbered.join(F.broadcast(starts), "part").withColumn(name, F.floor(row / size).cast("int"))
    return numbered.drop("place", "part", "rows_before"), -(-rows_before // size)
