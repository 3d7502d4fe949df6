"""Order-free fingerprints of documents: sums of vectors hashed from their paragraphs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.common import load
from tillroll.session import shared_root

#: Paragraphs are cut after sentence ends too, so that an edit touches few pieces.
PIECE_END = r"(?<=\n)|(?<=[.!?])(?= )"
#: Numbers that sum 32-bit hashes: different sets of pieces give different sums.
WIDE = 4
#: Numbers that each sum three single hash bits, 16 bits apart: their distance tells how many pieces differ.
NARROW, LANES = 32, 3
LANE_BITS = 0x0000000100010001
#: Every number of a fingerprint is kept modulo this power of two.
MODULUS_MASK = 2**48 - 1


def _terms(piece: Column) -> list[Column]:
    """What one piece adds to each number of a fingerprint; the first number counts pieces."""
    planes = [F.xxhash64(piece, F.lit(WIDE + p)) for p in range(NARROW // 16)]
    return [
        F.lit(1).cast("long"),
        *[F.xxhash64(piece, F.lit(i)).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(WIDE)],
        *[F.shiftrightunsigned(h, s).bitwiseAND(F.lit(LANE_BITS)) for h in planes for s in range(16)],
    ]


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` (array of numbers) of each group's ``text``.

    A fingerprint is the sum of its pieces' vectors modulo a power of two, so
    it does not depend on their order, and :func:`inserted` and
    :func:`deleted` update it without the rest of the text.  Pieces are
    summed where the text is read; one row per text is shuffled.  NULL counts
    as an empty text, which is one empty piece.
    """
    pieces = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), PIECE_END)).alias("piece"))
    terms = _terms(F.col("piece"))
    sums = pieces.groupBy(*keys).agg(*[F.sum(t).alias(f"s{i}") for i, t in enumerate(terms)])
    return sums.select(*keys, F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(MODULUS_MASK)) for i in range(len(terms))]).alias("fingerprint"))


def inserted(fingerprint: Column, pieces: Column) -> Column:
    """Fingerprint of a text after the text with fingerprint ``pieces`` is put into it."""
    return F.zip_with(fingerprint, pieces, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def deleted(fingerprint: Column, pieces: Column) -> Column:
    """Fingerprint of a text after the text with fingerprint ``pieces`` is taken out of it."""
    return F.zip_with(fingerprint, pieces, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, 0 to 1 (standard error up to about 0.15).

    Counting each hash bit as plus or minus one, the expected square of a
    lane's difference is the number of pieces that differ.
    """

    def lane(x: Column, pieces: Column, i: int) -> Column:
        ones = F.shiftrightunsigned(x, 16 * i).bitwiseAND(F.lit(0xFFFF))
        return F.pmod(2 * ones - pieces + 2**15, F.lit(2**16)) - 2**15

    def squares(x: Column, y: Column) -> Column:
        lanes = [(lane(x, a[0], i), lane(y, b[0], i)) for i in range(LANES)]
        return F.struct(
            reduce(add, [(p - q) * (p - q) for p, q in lanes]).alias("apart"), reduce(add, [p * p + q * q for p, q in lanes]).alias("both")
        )

    narrow = F.zip_with(F.slice(a, WIDE + 2, NARROW), F.slice(b, WIDE + 2, NARROW), squares)
    total = F.aggregate(
        narrow, F.struct(F.lit(0).cast("long").alias("apart"), F.lit(0).cast("long").alias("both")),
        lambda s, x: F.struct((s["apart"] + x["apart"]).alias("apart"), (s["both"] + x["both"]).alias("both")),
        lambda s: F.greatest(1 - s["apart"] / F.greatest(s["both"], F.lit(1)), F.lit(0.0)),
    )
    return F.when(a == b, 1.0).otherwise(F.least(total, F.lit(1.0)))


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal digits of a fingerprint, 12 for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 12, "0"))), "")


def with_previous(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, n_chars, previous, previous_chars)``: each document and the one before it by doc_id, in a ring.

    Ids are dealt into ranges; only the last id of each range meets the
    others in one place.
    """
    ids = docs.select("doc_id", "key", F.length("text").cast("long").alias("n_chars")).distinct()
    ranged = ids.repartitionByRange("doc_id", "key").withColumn("part", F.spark_partition_id()).checkpoint()
    document = F.struct("key", "n_chars")
    ends = ranged.groupBy("part").agg(F.max_by(document, F.struct("doc_id", "key")).alias("last"))
    ends = ends.select(
        "part",
        F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max_by("last", "part").over(Window.partitionBy())).alias("before"),
    )
    previous = F.coalesce(F.lag(document).over(Window.partitionBy("part").orderBy("doc_id", "key")), "before")
    return ranged.join(ends, "part").withColumn("before", previous).select(
        "doc_id", "key", "n_chars", F.col("before.key").alias("previous"), F.col("before.n_chars").alias("previous_chars")
    )


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and of an edit that replaces its last quarter by the start of the next document.

    Shows how fingerprints tell an edited copy from another text.  A NULL
    doc_id comes first; rows that repeat doc_id and text are one document.
    """
    shared_root(spark)
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text").cast("string")).alias("key")
    docs = load(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", key)
    ring = with_previous(docs).checkpoint()
    # Both joins read one shuffle of the texts; only the donated beginnings move again.
    texts = docs.select("key", "text").dropDuplicates(["key"])

    def quarter(n_chars: str) -> Column:
        return F.floor(F.col(n_chars) / 4).cast("int")

    donated = texts.join(ring.select("key", "previous", "previous_chars"), "key").select(
        F.col("previous").alias("key"), F.substr("text", F.lit(1), quarter("previous_chars")).alias("donated")
    )
    kept = F.substr("text", F.lit(1), F.col("n_chars").cast("int") - quarter("n_chars"))
    edited = texts.join(ring, "key").join(donated, "key").withColumn("edited", F.concat(kept, "donated"))
    own = F.struct(F.lit(False).alias("edited"), F.lit(None).cast("string").alias("sha256"), F.col("text").alias("text"))
    changed = F.struct(F.lit(True).alias("edited"), F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text"))
    versions = edited.select("key", "previous", "doc_id", "n_chars", F.explode(F.array(own, changed)).alias("v")).select(
        "key", "previous", "doc_id", "n_chars", "v.*"
    )
    prints = fingerprints(versions, "key", "previous", "doc_id", "n_chars", "edited", "sha256")
    # Each document's own fingerprint also goes to the document before it.
    to = F.when(F.col("edited"), F.array("key")).otherwise(F.array("key", "previous"))
    sent = prints.select("*", F.posexplode(to).alias("as_next", "to"))
    mine = F.col("as_next") == 0

    def only(condition: Column, column: str) -> Column:
        return F.first(F.when(condition, F.col(column)), ignorenulls=True)

    met = sent.groupBy("to").agg(
        only(mine, "doc_id").alias("doc_id"), only(mine, "n_chars").alias("n_chars"), F.max("sha256").alias("edited_sha256"),
        only(mine & ~F.col("edited"), "fingerprint").alias("own"), only(F.col("edited"), "fingerprint").alias("changed"),
        only(~mine, "fingerprint").alias("next"),
    )
    return met.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
