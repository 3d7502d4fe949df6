"""Mixing text sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.ranges import running_start
from tillroll.plans.common import load
from tillroll.session import shared_root, written

#: Words in a block of the mix.
BLOCK_WORDS = 256
#: 2**32 divided by the golden ratio: steps of this size spread evenly over 2**32 points.
GOLDEN_STEP = 2654435769
CELLS = 4096
#: Columns that whole documents carry while they are mixed.
ROW, REPEATS = "_mixed_row", "_mixed_repeats"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def golden_point(i: Column) -> Column:
    """The ``i``-th point of the golden-ratio sequence, as a whole number below 2**32."""
    low = i.bitwiseAND(F.lit(0xFFFF)) * GOLDEN_STEP
    high = (F.shiftright(i, 16).bitwiseAND(F.lit(0xFFFF)) * GOLDEN_STEP).bitwiseAND(F.lit(0xFFFF)) * 65536
    return (low + high).bitwiseAND(F.lit(0xFFFFFFFF))


def source_targets(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``(source_key, source_size, target, from_point, to_point)`` per source of ``rows (source, source_key, size)``.

    Sources take ``weights`` in turn, by code point with NULL last, and share
    the total size.  A target stops at ``most_repeats`` times its source's
    size; what it gives up is shared out again by weight.  Ordered by size per
    weight, the common level of the others first rises while full sources are
    taken out and then falls, so its maximum is the level that leaves nobody
    above the limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    targets = (
        rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * most_repeats)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
        )
        .withColumn("target", F.least(F.col("room").cast("double"), F.col("weight") * F.max("level").over(everything)))
    )
    upto = F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, 0))
    scale = F.lit(float(2**32)) / F.greatest(F.sum("target").over(everything), F.lit(1.0))
    return targets.withColumn("to_point", upto * scale).select(
        "source_key", "source_size", "target",
        F.coalesce(F.lag("to_point").over(by_name), F.lit(0.0)).alias("from_point"), "to_point",
    )


def _spread(first: Column, end: Column, size: int) -> Column:
    """One row for each stretch of ``size`` that ``[first, end)`` touches."""
    return F.explode(F.sequence(F.floor(first / size), F.floor((end - 1) / size)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs (doc_id, text, source)``: the pieces of the mix, and the measured documents.

    The first result has a row for each piece ``(slot, row, first_word,
    words)``, the second one ``(row, doc_id, source, text_hash, size,
    source_size, target)`` per document.  Golden-ratio points map the slots of
    the mix to sources through their cumulative shares, so any stretch of the
    mix is close to the shares.  A source's documents, in hash order, form a
    stream that starts again when it ends; the ``n``-th slot of a source takes
    the ``n``-th block of that stream, until the target is met.  The schedule
    runs a little longer than the mix, and sources that uneven spacing still
    leaves short, mostly those of a few words, get their missing slots after
    it.  Documents without words are measured but not taken, NULL is a
    source of its own, and repeated rows count each.
    """
    spark = docs.sparkSession
    shared_root(spark)
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("source_key")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", key,
        F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"),
    ).withColumn("h", F.xxhash64("doc_id", "text_hash")).checkpoint()
    targets = source_targets(rows, weights, most_repeats).checkpoint()
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total / BLOCK_WORDS)
    slots += slots // 16 + 256

    cell = F.explode(F.sequence(F.floor(F.col("from_point") * CELLS / 2**32), F.floor(F.col("to_point") * CELLS / 2**32))).alias("cell")
    shares = targets.where("target > 0").select("*", cell)
    points = spark.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    points = points.withColumn("cell", F.shiftright("point", 20)).join(shares, "cell").where(
        (F.col("point") >= F.col("from_point")) & (F.col("point") < F.col("to_point"))
    )
    columns = ["slot", "source_key", "source_size", "target"]
    owned = points.groupBy("source_key").agg(F.count(F.lit(1)).alias("owned"))
    lacks = F.ceil(F.col("target") / BLOCK_WORDS) - F.coalesce("owned", F.lit(0))
    short = targets.where("target > 0").join(owned, "source_key", "left").withColumn("lacks", lacks).where("lacks > 0")
    end = F.sum("lacks").over(Window.orderBy("source_key")) + slots
    late = short.withColumn("end", end).withColumn("slot", F.explode(F.sequence(F.col("end") - F.col("lacks"), F.col("end") - 1)))
    # The missing slots are at most one for each block of the mix and one for each source.
    step = 2**62 // (2 * slots + targets.count())
    ordered = points.select(*columns).unionByName(late.select(*columns)).select(
        *columns, (F.col("slot") * step).alias("h"), F.lit(BLOCK_WORDS).alias("words")
    )
    taken = running_start(ordered, "source_key", "h", "words").withColumn(
        "end", F.least(F.col("start") + F.col("words"), F.round("target").cast("long"))
    ).where("end > start")
    # A slot may cross the end of its source's stream and go on at the start.
    each_pass = F.explode(F.sequence(F.floor(F.col("start") / F.col("source_size")), F.floor((F.col("end") - 1) / F.col("source_size"))))
    passed = F.col("pass") * F.col("source_size")
    taken = taken.withColumn("pass", each_pass).select(
        "slot", "source_key", (F.greatest("start", passed) - passed).alias("from_word"), F.least(F.col("end") - passed, "source_size").alias("to_word")
    ).withColumn("block", _spread(F.col("from_word"), F.col("to_word"), BLOCK_WORDS))

    stream = running_start(rows.where("size > 0").select("row", "source_key", "h", "size"), "source_key", "h", "size")
    stream = stream.withColumn("block", _spread(F.col("start"), F.col("start") + F.col("size"), BLOCK_WORDS))
    in_block = F.col("block") * BLOCK_WORDS
    low = F.greatest("from_word", "start", in_block)
    high = F.least(F.col("to_word"), F.col("start") + F.col("size"), in_block + BLOCK_WORDS)
    pieces = stream.join(taken, ["source_key", "block"]).where(high > low).select(
        "slot", "row", (low - F.col("start")).alias("first_word"), (high - low).alias("words")
    )
    measured = rows.join(targets.select("source_key", "source_size", "target"), "source_key").drop("source_key", "h")
    return pieces, measured


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix has them, in whole documents; all columns kept, whatever their names.

    A document first stands in the mix as often as its words are taken,
    rounded down.  The words that a source still lacks then come from whole
    documents that were taken in part, those with the greatest part first, as
    long as they bring the source nearer to its target.  A source too small
    for any of its documents keeps its shortest one.  Documents without words
    are left out.
    """
    # Written once: the rows keep their numbers however often they are read.
    numbered = written(docs.withColumn(ROW, F.monotonically_increasing_id()), "unmixed")
    pieces, measured = mix_sources(numbered.select(F.col(ROW).alias("doc_id"), "text", "source"))
    words = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("source_key")
    taken = F.coalesce("taken", F.lit(0))
    measured = measured.where("size > 0").join(words, "row", "left").select(
        F.col("doc_id").alias(ROW), key, "size", "target", F.floor(taken / F.col("size")).alias("whole"), (taken % F.col("size") / F.col("size")).alias("part")
    )
    measured = written(measured, "measured")
    sources = measured.groupBy("source_key").agg(
        (F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("lacks"), F.max("whole").alias("most"), F.min_by(ROW, F.struct("size", ROW)).alias("shortest")
    )
    # Four classes of parts, in each the order of a hash: running_start splits them among tasks.
    order = (3 - F.floor(F.col("part") * 4)) * 2**61 + F.xxhash64(ROW).bitwiseAND(F.lit(2**61 - 1))
    partly = measured.where("part > 0").join(sources, "source_key").where("size <= 2 * lacks").withColumn("h", order)
    partly = running_start(written(partly, "partly_taken"), "source_key", "h", "size").where("start + size / 2 <= lacks")
    chosen = written(partly.select(ROW, "source_key"), "chosen")
    lone = sources.where("most = 0").join(chosen, "source_key", "left_anti").select(F.col("shortest").alias(ROW), F.lit(1).alias("n"))
    repeats = measured.select(ROW, F.col("whole").alias("n")).unionByName(chosen.select(ROW, F.lit(1).alias("n"))).unionByName(lone)
    repeats = repeats.groupBy(ROW).agg(F.sum("n").cast("int").alias(REPEATS)).where(F.col(REPEATS) > 0)
    return numbered.join(repeats, ROW).withColumn(ROW, F.explode(F.sequence(F.lit(1), REPEATS))).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix at weights 1, 2, 3 takes, and its source's target."""
    pieces, measured = mix_sources(load(spark, tables_dir, "documents"))
    words = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return measured.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
