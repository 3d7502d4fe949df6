"""Toxicity scores from two Kneser-Ney spelling models, one of toxic and one of ordinary text.

Insults are inflected, compounded and misspelt, so the models predict the
characters of words, not words.  Both classes back off to one shared model
built from the counts of both: an expression too rare to be judged gets the
same probability from either side and leaves the comparison alone.

The models are a table of n-grams that grows with the labelled texts.  Each
distinct word is judged once, by a join with that table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import unused
from tillroll.plans.common import load
from tillroll.session import free_finished_shuffles, new_work_dir

WORD = re.compile(r"\w+")
#: Characters in an n-gram: the predicted one and its context.
ORDER = 6
DISCOUNT = 0.75
START, END = "\x02", "\x03"
#: Bits of the filter that spares clean words the join with the toxic ones (a power of two, broadcast).
#: When it fills up, more clean words reach that join; the scores stay the same.
FILTER_BITS = 2**26
#: A table of up to so many n-grams (about 200 MB) is sent to the words; beyond that, the words are sent to the table.
SENT_GRAMS = 2_000_000
#: Up to so many labels (about 60 MB) are sent to the texts; beyond that, texts and labels are shuffled by document.
SENT_LABELS = 2_000_000
#: A word counts only as far as its ratio exceeds this (in nats).  Smaller
#: ratios mostly show that the ordinary model saw more text, and would add up.
MARGIN = 2.0
#: Words added to each text's length, so a few odd words do not condemn a short text.
LENGTH_PRIOR = 12
#: Most labelled texts used to turn log-likelihood ratios into probabilities.
CALIBRATION_ROWS = 20_000
#: Words a task remembers before it starts afresh.
MEMORY_WORDS = 400_000


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log-likelihood ratio of a word, and the logistic curve over a text's mean.

    ``contexts (context, unseen, seen)`` holds the ratio of each context for
    an unseen next character, and for each character seen there its difference
    from that.  The ratio of a word is the sum over all its characters.
    """

    contexts: DataFrame
    slope: float = 1.0
    offset: float = 0.0


def _class_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each word in toxic and in ordinary texts, summed over many texts before they are sent."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows() -> pd.DataFrame:
        words = pd.Series(list(counts[0].keys() | counts[1].keys()), dtype="object")
        out = pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "ordinary": [counts[0][w] for w in words]})
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(WORD.findall((text or "").lower()))
            if len(counts[0]) > MEMORY_WORDS:
                yield rows()
    yield rows()


def _spelt() -> Column:
    return F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))


def _starts() -> Column:
    return F.sequence(F.lit(1), F.length("word") + 1)


def _log_ratios(words: DataFrame) -> DataFrame:
    """The written table ``(context, unseen, seen)`` of a :class:`ToxicityModel` from ``words (word, toxic, ordinary)``."""
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    grams = written(
        words.select("toxic", "ordinary", F.explode(F.transform(_starts(), lambda i: F.substring(_spelt(), i, ORDER))).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "grams",
    )
    # Continuation counts: in how many longer n-grams each shorter one is the ending.
    levels = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        endings = levels[n + 1].groupBy(F.expr(f"right(gram, {n})").alias("gram"))
        levels[n] = written(endings.agg(F.count(F.lit(1)).alias("kinds")), f"endings_{n}")
    characters = levels[1].agg(F.sum("kinds").alias("all_kinds"), F.count(F.lit(1)).alias("characters")).first()
    shared = levels[1].select(
        "gram",
        (
            (F.col("kinds") - DISCOUNT) / F.lit(characters["all_kinds"] or 1)
            + F.lit(DISCOUNT / (characters["all_kinds"] or 1))
        ).alias("p"),
    )
    for n in range(2, ORDER):
        table = levels[n].withColumn("context", F.expr(f"left(gram, {n - 1})"))
        contexts = table.groupBy("context").agg(F.sum("kinds").alias("total"), F.count(F.lit(1)).alias("followers"))
        shorter = shared.select(F.col("gram").alias("shorter"), F.col("p").alias("backoff"))
        shared = (
            table.join(contexts, "context")
            .withColumn("shorter", F.expr(f"right(gram, {n - 1})"))
            .join(shorter, "shorter")
            .select("gram", ((F.col("kinds") - DISCOUNT + DISCOUNT * F.col("followers") * F.col("backoff")) / F.col("total")).alias("p"))
        )
    table = grams.withColumn("context", F.expr(f"left(gram, {ORDER - 1})"))
    by_class = []
    for c in ("toxic", "ordinary"):
        by_class += [F.sum(c).alias(f"{c}_total"), F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_followers")]
    contexts = table.groupBy("context").agg(*by_class)

    def backoff_weight(c: str) -> Column:
        return F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_followers") / F.col(f"{c}_total")).otherwise(1.0)

    def probability(c: str) -> Column:
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{c}_total"), F.lit(1))
        return kept + backoff_weight(c) * F.col("p")

    unseen = F.log(backoff_weight("toxic") / backoff_weight("ordinary"))
    seen = (
        table.join(contexts, "context")
        .withColumn("shorter", F.expr(f"right(gram, {ORDER - 1})"))
        .join(shared.withColumnRenamed("gram", "shorter"), "shorter")
        .select("context", F.struct(
            F.right("gram", F.lit(1)).alias("next"), (F.log(probability("toxic") / probability("ordinary")) - unseen).cast("float").alias("adds")
        ).alias("one"))
    )
    # At most one entry for each character of the alphabet.
    seen = seen.groupBy("context").agg(F.map_from_entries(F.collect_list("one")).alias("seen"))
    return written(contexts.select("context", unseen.cast("float").alias("unseen")).join(seen, "context"), "ratios")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` whose ``labels (doc_id, toxic)`` are 0 or 1.

    Word counts cover all labelled texts but one in eight, chosen by text so
    that copies stay together; those set the curve from ratio to probability,
    at most ``CALIBRATION_ROWS`` of them.  Every n-gram of the counted words
    is kept.  Rows with a NULL label or doc_id are not used.  Without both
    classes every text scores 0.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    if marked.count() <= SENT_LABELS:
        marked = F.broadcast(marked)
    part = F.pmod(F.xxhash64("text"), F.lit(8))
    texts = docs.select("doc_id", "text")
    counted = texts.where(part != 0).join(marked, "doc_id").select("text", "toxic")
    words = counted.mapInPandas(_class_words, "word string, toxic long, ordinary long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    free_finished_shuffles(docs.sparkSession)
    model = ToxicityModel(_log_ratios(words))
    rows = texts.where(part == 0).join(marked, "doc_id")
    rated = with_mean_ratio(rows, model, "ratio").select("toxic", "ratio", F.xxhash64("doc_id", "text").alias("h"))
    sample = rated.orderBy("h").limit(CALIBRATION_ROWS).toArrow()
    model.slope, model.offset = _logistic(sample["ratio"].to_numpy(), sample["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    if len(np.unique(y)) < 2:
        return 0.0, -50.0
    scale = float(np.std(x)) or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + ridge * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    return float(weights[0] / scale), float(weights[1])


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words: set[str] = set()
    for batch in batches:
        for text in batch["text"]:
            words.update(WORD.findall((text or "").lower()))
            if len(words) > MEMORY_WORDS:
                yield pd.DataFrame({"word": list(words)}, dtype="object")
                words.clear()
    yield pd.DataFrame({"word": list(words)}, dtype="object")


def toxic_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(word, excess)``: the lower-case words of ``texts`` whose log-likelihood ratio exceeds ``MARGIN``, and by how much."""
    words = texts.select("text").mapInPandas(_distinct_words, "word string").distinct()
    parts = F.transform(_starts(), lambda i: F.struct(
        F.substring(_spelt(), i, ORDER - 1).alias("context"), F.substring(_spelt(), i + ORDER - 1, 1).alias("next")
    ))
    size = model.contexts.agg(F.sum(F.size("seen") + 1)).first()[0] or 0
    contexts = F.broadcast(model.contexts) if size <= SENT_GRAMS else model.contexts
    found = words.select("word", F.explode(parts).alias("part")).select("word", "part.*").join(contexts, "context")
    adds = F.col("unseen") + F.coalesce(F.try_element_at("seen", F.col("next")), F.lit(0.0))
    return found.groupBy("word").agg((F.sum(adds) - MARGIN).alias("excess")).where("excess > 0")


def _word_filter(words: DataFrame) -> bytes:
    """A bit for the hash of every word; a word whose bit is not set is not in the table."""
    bit = F.xxhash64("word").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")
    cells = words.select(bit).groupBy(F.shiftright("bit", 6).cast("int").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
    cells = cells.toArrow()
    out = np.zeros(FILTER_BITS // 64, "<i8")
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.tobytes()


def with_mean_ratio(docs: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """``docs`` with a new ``column``: the excess of all toxic words in each whole text, divided by its length in words.

    Equal texts are rated once.  Only words that may be toxic leave the task
    that reads the text.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "toxicity")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    toxic = written(toxic_words(docs, model), "words")
    shared = spark.sparkContext.broadcast(_word_filter(toxic))

    def maybe_toxic(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                words = WORD.findall((text or "").lower())
                if len(known) > MEMORY_WORDS:
                    known.clear()
                for w in set(words).difference(known):
                    bit = xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"), 42) & (FILTER_BITS - 1)
                    known[w] = bool(bits[bit >> 3] >> (bit & 7) & 1)
                counts = Counter(filter(known.__getitem__, words))
                rows += [(key, w, n / (len(words) + LENGTH_PRIOR)) for w, n in counts.items()]
            yield pd.DataFrame(rows, columns=["text_key", "word", "share"])

    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    shares = keyed.select(F.col(key).alias("text_key"), "text").mapInPandas(maybe_toxic, "text_key binary, word string, share double").distinct()
    ratios = written(shares.join(toxic, "word").groupBy(F.col("text_key").alias(key)).agg(F.sum(F.col("share") * F.col("excess")).alias(column)), "texts")
    return keyed.join(ratios, key, "left").drop(key).fillna(0.0, [column])


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a reader would label each whole text toxic; NULL counts as empty.

    All other columns stay as they are; one named ``column`` is replaced.
    """
    ratio = unused(docs, "ratio")
    score = 1 / (1 + F.exp(-(F.col(ratio) * model.slope + model.offset)))
    return with_mean_ratio(docs, model, ratio).withColumn(column, score).drop(ratio)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that no label is learnt from; a NULL id belongs to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of two thirds of them."""
    docs = load(spark, tables_dir, "documents")
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))), load(spark, tables_dir, "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
