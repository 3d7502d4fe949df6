"""Packing documents into fixed token windows by non-negative least squares."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.ranges import running_start
from tillroll.llm.tokens import token_ids, tokenizer_file
from tillroll.plans.common import load
from tillroll.session import new_work_dir

#: Lengths are grouped into this many bins a window; a piece counts as its bin's upper end.
BINS = 256
#: Most pieces that one recipe puts into a window.
DEPTH = 3


def window_recipes(bins: int = BINS, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """Every way to fill ``bins`` exactly with 1 to ``depth`` lengths, longest first."""

    def fill(left: int, most: int, parts: int):
        if parts == 1:
            if left <= most:
                yield (left,)
            return
        if left <= most:
            yield (left,)
        for first in range(min(left - 1, most), -(-left // parts) - 1, -1):
            for rest in fill(left - first, first, parts - 1):
                yield (first, *rest)

    return list(dict.fromkeys(fill(bins, bins, depth)))


def solve_repeats(histogram: np.ndarray, recipes: list[tuple[int, ...]], rounds: int = 3000) -> np.ndarray:
    """How often to use each recipe so that no bin is overdrawn, close to the least-squares optimum.

    Minimises the squared difference between the pieces that the recipes use
    and ``histogram`` (index: length in bins) over non-negative repeats, by
    accelerated projected gradients, then rounds down and takes back what
    still exceeds a bin.
    """
    parts = np.zeros((len(recipes), DEPTH), dtype=np.int64)
    for i, r in enumerate(recipes):
        parts[i, : len(r)] = r
    total = histogram.sum() or 1
    wanted = histogram / total
    wanted[0] = 0.0
    used = parts > 0
    step = 1.0 / _largest_eigenvalue(parts, used, len(histogram))
    x = np.zeros(len(recipes))
    y, t = x, 1.0
    for _ in range(rounds):
        gap = np.bincount(parts.ravel(), (used * y[:, None]).ravel(), len(histogram)) - wanted
        gap[0] = 0.0
        new = np.maximum(y - step * gap[parts].sum(axis=1), 0.0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    repeats = np.floor(x * total + 1e-6).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    for i in np.argsort(-repeats, kind="stable"):
        need = defaultdict(int)
        for part in recipes[i]:
            need[part] += 1
        repeats[i] = min([repeats[i], *(left[part] // n for part, n in need.items())])
        for part, n in need.items():
            left[part] -= n * repeats[i]
    return repeats


def _largest_eigenvalue(parts: np.ndarray, used: np.ndarray, size: int) -> float:
    v = np.ones(len(parts))
    for _ in range(50):
        bins = np.bincount(parts.ravel(), (used * v[:, None]).ravel(), size)
        bins[0] = 0.0
        v = bins[parts].sum(axis=1)
        norm = np.linalg.norm(v)
        v /= norm
    return norm * 1.05


def _seats(recipes: list[tuple[int, ...]], repeats: np.ndarray) -> pd.DataFrame:
    """For each bin, which ranks of its pieces go to which recipe: one row per recipe and part."""
    taken: dict[int, int] = defaultdict(int)
    first_sequence, rows = 0, []
    for recipe, n in zip(recipes, repeats.tolist()):
        if n:
            for place, part in enumerate(recipe):
                rows.append((part, taken[part], taken[part] + n, first_sequence, place))
                taken[part] += n
            first_sequence += n
    return pd.DataFrame(rows, columns=["bin", "from_rank", "to_rank", "first_sequence", "place"]).astype("int64")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048) -> DataFrame:
    """Cut and place every row of ``docs (doc_id, text)`` into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids`` (little-endian
    32-bit), ``doc_tokens, sequence_id, offset``.  A document is its ids and
    ``end_id``, so an empty or NULL text is one token.  Long documents give up
    full windows first.  What remains of each document is counted in a
    histogram of ``BINS`` lengths; least squares chooses how often each
    combination of up to ``DEPTH`` lengths fills a window.  Pieces that no
    combination takes are laid end to end, longest first, and cut where a
    window ends.  Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    tokenised = docs.select("doc_id", token_ids(F.col("text"), tokenizer_path, end_id).alias("ids"))
    (
        tokenised.withColumn("row", F.monotonically_increasing_id())
        .withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
        .write.parquet(f"{folder}/ids", compression="zstd")
    )
    ids = spark.read.parquet(f"{folder}/ids")
    unit = window // BINS
    rests = ids.select(
        "row", "doc_tokens", (F.col("doc_tokens") % window).alias("length"), F.floor(F.col("doc_tokens") / window).alias("full"),
        F.xxhash64("row").alias("h"),
    ).withColumn("bin", F.ceil(F.col("length") / unit).cast("int"))

    counts = rests.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("full").alias("full")).toPandas()
    histogram = np.zeros(BINS + 1)
    histogram[counts["bin"]] = counts["n"]
    histogram[0] = 0
    recipes = window_recipes()
    repeats = solve_repeats(histogram, recipes)
    seats = _seats(recipes, repeats)
    by_recipe = int(repeats.sum())
    full = int(counts["full"].sum())

    # The rank of a piece among those of its bin decides its seat.
    ranked = running_start(rests.where("length > 0").withColumn("one", F.lit(1)), "bin", "h", "one")
    table = spark.createDataFrame(seats, "bin int, from_rank long, to_rank long, first_sequence long, place int")
    (
        ranked.join(
            F.broadcast(table),  # at most DEPTH rows for each recipe, whatever the input
            (ranked["bin"] == table["bin"]) & (F.col("start") >= F.col("from_rank")) & (F.col("start") < F.col("to_rank")),
            "left",
        )
        .select(
            "row", "doc_tokens", "length", "h", "place",
            (F.col("first_sequence") + F.col("start") - F.col("from_rank")).alias("sequence_id"),
        )
        .write.parquet(f"{folder}/seated")
    )
    ranked = spark.read.parquet(f"{folder}/seated")
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    seated = ranked.where(F.col("sequence_id").isNotNull()).select(
        "row", (F.col("doc_tokens") - F.col("length")).alias("start"), "length", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )

    # Full windows, then the pieces that no recipe took: both are laid end to end and cut at window ends.
    whole = rests.where("full > 0").select("row", F.lit(0).alias("part"), "h", (F.col("full") * window).alias("words"), F.lit(0).cast("long").alias("begin"))
    spare = ranked.where(F.col("sequence_id").isNull()).select(
        "row", F.lit(1).alias("part"), "h", F.col("length").alias("words"), (F.col("doc_tokens") - F.col("length")).alias("begin")
    )
    laid = running_start(whole.unionByName(spare), "part", "h", "words")
    first_sequence = F.when(F.col("part") == 0, int(repeats.sum())).otherwise(int(repeats.sum() + (counts["full"].sum() or 0)))
    windows = F.sequence(F.floor(F.col("start") / window), F.floor((F.col("start") + F.col("words") - 1) / window))
    low = F.greatest(F.col("start"), F.col("w") * window)
    high = F.least(F.col("start") + F.col("words"), (F.col("w") + 1) * window)
    cut = laid.withColumn("w", F.explode(windows)).select(
        "row", (F.col("begin") + low - F.col("start")).alias("start"), (high - low).alias("length"),
        (F.col("w") + first_sequence).alias("sequence_id"), (low - F.col("w") * window).alias("offset"),
    )
    return seated.unionByName(cut).join(ids, "row").select(
        "doc_id", "start", "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens", "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack(load(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
