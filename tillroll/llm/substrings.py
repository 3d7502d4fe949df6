"""Removing long passages that occurred earlier in the collection, byte by byte, with suffix arrays.

Passages are not looked for everywhere.  Every ``LENGTH``-byte string has one
anchor, the ``GRAM``-byte piece in it with the smallest hash, so two equal
strings have equal anchors at the same place.  Only the surroundings of anchors
that occur more than once are compared, and only suffix arrays of surroundings
that are partly alike are built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.common import load
from tillroll.session import delete_own, free_finished_shuffles, new_work_dir

LENGTH = 100
GRAM = 40
#: Longer texts are searched in pieces of this many starts (a power of two).
PIECE = 1 << 21
#: Bytes of surroundings in one suffix array; an anchor's surroundings stay together.
ARRAY_BYTES = 1 << 20
#: Most bits of the filter that keeps unrepeated anchors from being written (a power of two).
#: When it fills up, more of them are; a join then removes them.
FILTER_BITS = 1 << 28
#: Most different surroundings of one anchor that meet in a suffix array; those of more common anchors are compared string by string.
ALIKE = 10_000


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, text, first, count)`` of each anchor: it stands for the strings of a text that start at ``first`` and the ``count - 1`` next bytes.

    The texts are searched as one, since most are short; strings that would
    cross from one into the next are left out.
    """
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    inside = np.ones(len(data), bool)
    for end in ends.tolist():
        inside[max(end - LENGTH + 1, 0) : end] = False
    parts = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        parts.append(_piece_anchors(data[begin : begin + PIECE + LENGTH - 1], inside[begin : begin + PIECE], begin))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    h, first, count = map(np.concatenate, zip(*parts))
    text = np.searchsorted(ends, first, "right")
    return h, text, first - np.append(0, ends)[text], count


def _piece_anchors(data: bytes, inside: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    h = np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    for step in (1, 2, 4, 8, 16, GRAM - 32):  # hashes of 2, 4, 8, 16, 32 and, overlapping, 40 bytes
        later = h[step:]
        h = (h[: len(later)] * np.uint64(0xD6E8FEB86659FD93)) ^ (later + (later >> np.uint64(29)))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    # The place fills the low bits, so the lowest number of a window also tells where it is.
    lowest = (h & np.uint64(~(2 * PIECE - 1) & (2**64 - 1))) | np.arange(len(h), dtype=np.uint64)
    span, width = 1, LENGTH - GRAM + 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        span += step
    place = (lowest & np.uint64(2 * PIECE - 1)).astype(np.int64)
    inside = inside[: len(place)]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])])
    count, some = np.diff(np.r_[first, len(place)]), inside[first]
    return h[place[first[some]]].view(np.int64), first[some] + begin, count[some]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), in order of at least their first ``LENGTH`` bytes.

    Two-stage sorting: a suffix that is smaller than the next one is sorted
    directly; every other one follows from its successor's place in a scan
    over the buckets of first bytes.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    at = np.searchsorted(change, np.arange(n))
    next_change = np.r_[change, n - 1][at]
    smaller = (at < len(change)) & (text[next_change] < text[np.minimum(next_change + 1, n - 1)])
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)])
    order = np.arange(len(direct))
    for offset in range(LENGTH // 8 * 8, -1, -8):
        order = order[np.argsort(_words(padded, direct[order] + offset), kind="stable")]
    direct = direct[order]
    ends = np.searchsorted(text[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        buckets[text[-1]].append(np.array([n - 1]))
    out = []
    for c in np.unique(text):
        wave = np.concatenate(buckets[c]) if buckets[c] else np.empty(0, np.int64)
        scanned = []
        while len(wave):
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == c) & ~smaller[before]]
        scanned.append(direct[ends[c] : ends[int(c) + 1]])
        bucket = np.concatenate(scanned)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        letters = text[before]
        for letter in np.unique(letters):
            buckets[letter].append(before[letters == letter])
    return np.concatenate(out) if out else np.empty(0, np.int64)


def _words(padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one big-endian number."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[starts + i]
    return out


def earlier_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs ``(doc, first, count)`` of string starts in ``rows (doc, first, bytes)`` that an earlier row or start also has."""
    text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    sizes = rows["bytes"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(text)) - begins[owner]
    order = suffix_array(text)
    order = order[inside[order] + LENGTH <= sizes[owner[order]]]
    # Neighbours whose common prefix reaches LENGTH hold the same string.
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    same = np.ones(max(len(order) - 1, 0), bool)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        words = _words(padded, order + offset)
        same &= words[1:] == words[:-1]
    group = np.cumsum(np.r_[True, ~same])[: len(order)]
    doc, start = rows["rank"].to_numpy()[owner[order]], rows["first"].to_numpy()[owner[order]] + inside[order]
    by_place = np.lexsort((start, doc, group))
    group, doc, start, who = group[by_place], doc[by_place], start[by_place], owner[order][by_place]
    later = np.r_[False, (group[1:] == group[:-1])] if len(group) else np.empty(0, bool)
    # The same place may be here twice, in the surroundings of two anchors; it is not earlier than itself.
    leader = np.maximum.accumulate(np.where(later, 0, np.arange(len(group)))) if len(group) else np.empty(0, np.int64)
    later &= (doc != doc[leader]) | (start != start[leader])
    who, start = who[later], start[later]
    by_row = np.lexsort((start, who))
    who, start = who[by_row], start[by_row]
    head = np.flatnonzero(np.r_[True, (who[1:] != who[:-1]) | (start[1:] != start[:-1] + 1)][: len(who)])
    return pd.DataFrame({
        "doc": rows["doc"].to_numpy()[who[head]], "first": start[head], "count": np.diff(np.r_[head, len(who)]),
    })


def _anchor_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors of each batch and how often they occur there, at most twice."""
    for _, texts in _encoded(batches):
        anchor, n = np.unique(anchors(texts)[0], return_counts=True)
        yield pd.DataFrame({"anchor": anchor, "n": np.minimum(n, 2).astype(np.int8)})


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """``(doc, texts)`` of at least ``PIECE`` bytes at a time, but for the last of a batch."""
    for batch in batches:
        docs, texts, size = [], [], 0
        for doc, text in zip(batch["doc"], batch["text"]):
            docs.append(doc)
            texts.append(text.encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= PIECE:
                yield np.array(docs), texts
                docs, texts, size = [], [], 0
        if texts:
            yield np.array(docs), texts


def _hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for every whole number in the one column of ``hashes``; at most ``FILTER_BITS``, 32 MB."""
    bits = min(FILTER_BITS, 1 << max(20, (hashes.count() * 16).bit_length()))
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1)).alias("bit")
    cells = hashes.select(bit).groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out


def _anchor_rows(batches: Iterator[pd.DataFrame], wanted: np.ndarray) -> Iterator[pd.DataFrame]:
    """Full rows of the anchors that ``wanted`` has a bit for."""
    digest = xxhash.xxh3_64_intdigest
    for docs, texts in _encoded(batches):
        h, text, first, count = anchors(texts)
        bit = h & (len(wanted) * 64 - 1)
        some = (wanted[bit >> 6] >> (bit & 63) & 1).astype(bool)
        h, text, first, count = h[some], text[some], first[some], count[some]
        ends = first + count + LENGTH - 1
        around = [digest(texts[t][a:b]) >> 1 for t, a, b in zip(text.tolist(), first.tolist(), ends.tolist())]
        yield pd.DataFrame({"anchor": h, "around": np.array(around, np.int64), "doc": docs[text], "first": first, "count": count})


def _array_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over rows that come sorted by anchor, cut only between anchors."""
    kept = None
    for batch in batches:
        kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        ended = kept["anchor"] != kept["anchor"].iloc[-1]
        if ended.any() and kept["bytes"].map(len).sum() > ARRAY_BYTES:
            yield _compare(kept[ended])
            kept = kept[~ended]
    if kept is not None and len(kept):
        yield _compare(kept)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    return earlier_strings(rows.assign(rank=rows["doc"].rank(method="dense").astype("int64")))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(w["anchor"], w["common"], doc, w["first"], data[w["first"] : w["first"] + w["count"] - 1 + LENGTH]) for w in wanted]
        yield pd.DataFrame(rows, columns=["anchor", "common", "doc", "first", "bytes"])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every ``LENGTH``-byte string of the surroundings, as a 128-bit hash."""
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        rows = [
            (digest(data[at : at + LENGTH]), doc, first + at, 1)
            for doc, first, data in zip(batch["doc"], batch["first"], batch["bytes"])
            for at in range(len(data) - LENGTH + 1)
        ]
        yield pd.DataFrame(rows, columns=["string", "doc", "first", "count"])


def _firsts(rows: DataFrame, *keys: str) -> DataFrame:
    """The earliest of the rows ``(doc, first, count)`` that share ``keys``."""
    return rows.groupBy(*keys).agg(F.min(F.struct("doc", "first", "count")).alias("one"))


def _later(rows: DataFrame, firsts: DataFrame, *keys: str) -> DataFrame:
    """The rows that are not the earliest with their ``keys``."""
    place = F.struct("doc", "first") != F.struct("one.doc", "one.first")
    return rows.join(firsts, [*keys]).where(place).select("doc", "first", "count")


def repeated_runs(texts: DataFrame, alike: int = ALIKE) -> DataFrame:
    """``(doc, first, count)``: runs of starts of ``LENGTH``-byte strings that occur earlier in ``texts (doc, text)``.

    ``doc`` is a unique whole number that gives the order of the texts.
    Surroundings that are wholly equal are settled by a join with the first
    of them; only different surroundings of one anchor go into suffix arrays.
    An anchor with more than ``alike`` different surroundings, such as a
    common line, would overfill one task: there, each string is looked up by
    its hash instead.  What is joined back is written first, so that Spark can
    split the rows of a common key among tasks.
    """
    spark = texts.sparkSession
    folder = new_work_dir(spark, "passages")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    free_finished_shuffles(spark)
    times = F.count(F.lit(1)).alias("n")
    # Most anchors occur once: their numbers alone are counted, and only the others are written with their places.
    counts = texts.mapInPandas(_anchor_counts, "anchor long, n byte").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = written(counts.where("n > 1").select("anchor"), "repeated_anchors")
    shared = spark.sparkContext.broadcast(_hash_filter(repeated))
    found = written(
        texts.mapInPandas(lambda batches: _anchor_rows(batches, shared.value), "anchor long, around long, doc long, first long, count int"), "anchors"
    )
    found = written(found.join(repeated, "anchor"), "repeated")
    delete_own(spark, f"{folder}/anchors")
    firsts = written(_firsts(found, "anchor", "around"), "firsts")
    copies = _later(found, firsts, "anchor", "around")

    unlike = written(firsts.groupBy("anchor").agg(times).where("n > 1").select("anchor", (F.col("n") > alike).alias("common")), "unlike")
    wanted = firsts.join(unlike, "anchor").groupBy(F.col("one.doc").alias("doc")).agg(
        F.collect_list(F.struct("anchor", "common", F.col("one.first").alias("first"), F.col("one.count").alias("count"))).alias("wanted")
    )
    around = written(
        texts.join(wanted, "doc").mapInPandas(_surroundings, "anchor long, common boolean, doc long, first long, bytes binary"), "surroundings"
    )
    partly = (
        around.where("not common").repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_array_rows, "doc long, first long, count int")
    )
    strings = around.where("common").mapInPandas(_strings, "string binary, doc long, first long, count int")
    again = _later(strings, written(_firsts(strings, "string"), "strings"), "string")
    return copies.unionByName(partly).unionByName(again)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"]):
            data = text.encode("utf-8", "surrogatepass")
            kept, removed, spans, at = [], 0, 0, 0
            for low, high in sorted((r["first"], r["first"] + r["count"] - 1 + LENGTH) for r in (runs if runs is not None else ())):
                if low > at or not spans:
                    kept.append(data[at:low])
                    spans += 1
                    removed += high - low
                    at = high
                elif high > at:
                    removed += high - at
                    at = high
            rows.append((doc, len(data), removed, spans, b"".join([*kept, data[at:]])))
        yield pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(texts: DataFrame, alike: int = ALIKE) -> DataFrame:
    """``(doc, n_bytes, n_removed, n_spans, kept)`` for every row of ``texts (doc, text)``.

    A byte goes if any ``LENGTH``-byte string over it also starts earlier, in
    a text of smaller ``doc`` or further ahead in its own.  ``kept`` holds
    the other bytes.  NULL counts as empty; texts shorter than ``LENGTH`` stay whole.
    ``alike`` only decides how common passages are compared, not what goes.
    """
    texts = texts.select("doc", F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_runs(texts, alike).groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return texts.join(runs, "doc", "left").mapInPandas(_cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a checksum of the rest.

    Documents come in the order of their ids, NULL first.  Rows that share an
    id are documents of their own, so a repeated row is removed as a copy.
    """
    path = f"{new_work_dir(spark, 'documents')}/numbered"
    order = ("doc_id", F.xxhash64("text"))
    docs = load(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Over sorted ranges these numbers rise with the order.
    docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("doc", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    cut = without_repeats(numbered.select("doc", "text"))
    # Checksums are taken before the join, which then moves no text.
    cut = cut.select("doc", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return cut.join(numbered.select("doc", "doc_id"), "doc").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
