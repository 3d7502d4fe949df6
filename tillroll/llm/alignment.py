"""Where two tokenizers cut the same texts: shared boundaries, overlapping tokens, and how usual each overlap is."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import tokenizer_file
from tillroll.plans.common import load
from tillroll.session import new_work_dir

#: Token ends that one piece of a merge holds.
WORK = 1 << 16
#: Characters of text that are aligned at a time, and documents that share one table of counts.
CHARACTERS, DOCUMENTS = 4_000_000, 4096
#: How byte-level tokenizers cut a text before they look for merges.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Links(NamedTuple):
    """Overlaps of two cuts of one byte string: positions of both tokens, and whether both end where the overlap ends."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray


def split_points(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` come before every ``work``-th end of their merge; equal ends of ``a`` come first.

    After ``d`` ends the merge stands somewhere on the diagonal ``i + j = d``;
    a binary search along each diagonal finds the place without merging.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        more = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[more]] = middle[more] + 1
        high[open_[~more]] = middle[~more]
    return low, diagonal - low


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ends in one piece of the merge, the ends of ``a`` and of ``b`` before each, and whether both have it."""
    ends = np.concatenate([a, b])
    ends.sort(kind="stable")  # two ascending runs: one linear merge
    new = np.append(True, ends[1:] != ends[:-1])
    return ends[new], np.searchsorted(a, ends[new]), np.searchsorted(b, ends[new]), np.diff(np.flatnonzero(np.append(new, True))) == 2


def link_tokens(a: np.ndarray, b: np.ndarray, work: int = WORK) -> Links:
    """Every overlap between tokens that end at ``a`` and tokens that end at ``b`` (ascending, same last end).

    Between two neighbouring ends of either side lies exactly one overlap.
    The merge is cut into pieces of equal work that don't need each other; an
    end that both sides share can fall on a cut, where the two halves are
    stitched into one.
    """
    at_a, at_b = split_points(a, b, work)
    found = []
    last = None
    for i, i_next, j, j_next in zip(at_a, at_a[1:], at_b, at_b[1:]):
        ends, in_a, in_b, shared = merge_piece(a[i:i_next], b[j:j_next])
        if len(ends) and ends[0] == last:
            found[-1].shared[-1] = True
            ends, in_a, in_b, shared = ends[1:], in_a[1:], in_b[1:], shared[1:]
        if len(ends):
            last = ends[-1]
            found.append(Links(in_a + i, in_b + j, shared))
    if not found:
        return Links(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    return Links(*map(np.concatenate, zip(*found)))


class Tokenizer(NamedTuple):
    """What aligning needs to know of a tokenizer: its encoder and the bytes and decimal digits of each id."""

    encode: object
    pieces: list[bytes]
    lengths: np.ndarray
    digits: np.ndarray


def _tokenizer(encode, pieces: list[bytes]) -> Tokenizer:
    digits = np.array([str(i).encode() for i in range(len(pieces))])
    return Tokenizer(encode, pieces, np.array([len(p) for p in pieces]), digits.view(np.uint8).reshape(len(pieces), -1))


@cache
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE file whose ids follow the order of its merges; special tokens are left out, so their strings are plain text."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"] for t in content["added_tokens"]}
    # Byte-level files write each byte as a visible character: itself where it has one, else the next from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])]) + 1)
    for piece, i in ids.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ids, special_tokens={})
    return _tokenizer(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces)


@cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentence-piece model, which puts a space before the text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return _tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def _written_groups(a_ids, b_ids, links: Links, a: Tokenizer, b: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all groups as ``a1,a2|b1;a3|b2,b3;`` in bytes, and the bytes up to the end of each group."""
    group = np.cumsum(links.shared) - links.shared
    group_of_a = group[np.flatnonzero(np.diff(links.a, append=len(a_ids)))]
    group_of_b = group[np.flatnonzero(np.diff(links.b, append=len(b_ids)))]
    n = int(links.shared.sum())
    a_before, b_before = (np.append(0, np.cumsum(np.bincount(g, minlength=n))) for g in (group_of_a, group_of_b))
    place_a = np.arange(len(a_ids)) + b_before[group_of_a]
    place_b = np.arange(len(b_ids)) + a_before[group_of_b + 1]
    width = max(a.digits.shape[1], b.digits.shape[1])
    out = np.zeros((len(a_ids) + len(b_ids), width + 1), np.uint8)
    for place, ids, own, of_group, end in ((place_a, a_ids, a, group_of_a, b"|"), (place_b, b_ids, b, group_of_b, b";")):
        out[place, : own.digits.shape[1]] = own.digits[ids]
        out[place, width] = np.where(np.diff(of_group, append=n) > 0, end[0], b","[0])
    used = out != 0
    return out[used], np.cumsum(used.sum(axis=1))[a_before[1:] + b_before[1:] - 1]


def align_texts(texts: list[str | None], a: Tokenizer, b: Tokenizer) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Tokens, groups and links of each text, and all their distinct id pairs with the number of texts that hold them linked.

    ``pairs`` has each text's distinct pairs as places in that second table,
    ``times`` how often each is linked, both as 32-bit integers.
    """
    n = len(texts)
    a_tokens, b_tokens = [np.empty(0, np.int64)] * n, [np.empty(0, np.int64)] * n
    some = [i for i, t in enumerate(texts) if t]
    for i, x, y in zip(some, a.encode([texts[i] for i in some]), b.encode([texts[i] for i in some])):
        data = (" " + texts[i]).encode()
        if b"".join(map(a.pieces.__getitem__, x)) == data == b"".join(map(b.pieces.__getitem__, y)):
            a_tokens[i], b_tokens[i] = np.array(x), np.array(y)
    n_a, n_b = np.array([len(x) for x in a_tokens]), np.array([len(y) for y in b_tokens])
    a_ids, b_ids = np.concatenate(a_tokens), np.concatenate(b_tokens)
    # Texts stand one after another; each ends where tokens of both sides end, so no group spans two.
    links = link_tokens(np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids]))
    doc = np.repeat(np.arange(n), n_a)[links.a]
    n_links = np.bincount(doc, minlength=n)
    n_groups = np.bincount(doc[links.shared], minlength=n)
    hashes = [""] * n
    if len(doc):
        written, group_end = _written_groups(a_ids, b_ids, links, a, b)
        written, at, last = written.tobytes(), 0, np.cumsum(n_groups) - 1
        for i in np.flatnonzero(n_groups):
            end = group_end[last[i]]
            hashes[i] = hashlib.sha256(written[at : end - 1]).hexdigest()
            at = end
    size = len(b.pieces)
    pair, times = np.unique(doc * (len(a.pieces) * size) + a_ids[links.a] * size + b_ids[links.b], return_counts=True)
    of_doc, pair = np.divmod(pair, len(a.pieces) * size)
    cuts = np.searchsorted(of_doc, np.arange(n + 1))
    distinct, place, docs = np.unique(pair, return_inverse=True, return_counts=True)
    place, times = place.astype(np.uint32), times.astype(np.uint32)
    aligned = pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
        "groups_sha256": pd.Series(hashes, dtype=object),
        "pairs": [place[i:j].tobytes() for i, j in zip(cuts, cuts[1:])],
        "times": [times[i:j].tobytes() for i, j in zip(cuts, cuts[1:])],
    })
    return aligned, pd.DataFrame({"a": distinct // size, "b": distinct % size, "docs": docs})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that none holds more than ``DOCUMENTS`` rows or, beyond one text, ``CHARACTERS`` characters."""
    for batch in batches:
        first, characters = 0, 0
        for i, size in enumerate(batch["text"].str.len().fillna(0)):
            if i > first and (characters + size > CHARACTERS or i - first == DOCUMENTS):
                yield batch.iloc[first:i]
                first, characters = i, 0
            characters += size
        yield batch.iloc[first:]


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) overlap in every text.

    Takes ``(doc_id, text)``, ignores other columns, and returns one row per
    row: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups`` between
    boundaries that both share, ``n_links`` (overlapping tokens),
    ``groups_sha256`` of the written groups, ``count_sum`` (for each link, the
    documents that hold its id pair linked, added up) and ``n_best`` (links
    whose pair is the most usual one of its A id).  Texts that are NULL,
    empty, or changed by either tokenizer have no tokens.

    Texts are aligned once, in blocks, and written with the blocks' distinct
    pairs.  Only those distinct pairs are shuffled to be counted; the counts
    come back to each block as one table, which its texts look up.
    """
    spark = docs.sparkSession

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b, part = byte_tokenizer(byte_path), piece_tokenizer(piece_path), TaskContext.get().partitionId()
        for k, block in enumerate(_blocks(batches)):
            aligned, pairs = align_texts(block["text"].tolist(), a, b)
            aligned.insert(0, "doc_id", block["doc_id"].array)
            aligned["block"] = (part << 32) + k
            aligned[["a", "b", "docs"]] = None
            yield aligned
            table = {c: [pairs[c].to_numpy()] for c in pairs}
            yield pd.DataFrame({"block": [(part << 32) + k]} | table).reindex(columns=aligned.columns).astype({"groups_sha256": object})

    counts = "n_a long, n_b long, n_groups long, n_links long"
    path = f"{new_work_dir(spark, 'aligned')}/texts"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInPandas(
        align, f"doc_id {id_type}, {counts}, groups_sha256 string, pairs binary, times binary, block long, a array<int>, b array<int>, docs array<long>"
    ).write.option("compression", "zstd").parquet(path)
    pairs = spark.read.parquet(path).where(F.col("docs").isNotNull()).select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("place", "pair")).select("block", "place", "pair.*")
    # An A id has at most as many partners as B has ids.
    usual = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count")).withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    tables = pairs.join(usual, ["a", "b"]).select("block", "place", "count", "best")

    def look_up(texts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("place")
        count, best = table["count"].to_numpy(), table["best"].to_numpy()
        held = [(np.frombuffer(p, np.uint32), np.frombuffer(t, np.uint32).astype(np.int64)) for p, t in zip(texts["pairs"], texts["times"])]
        texts["n_best"] = [int(best[p] @ t) if len(p) else 0 for p, t in held]
        texts["count_sum"] = [int(count[p] @ t) if len(p) else 0 for p, t in held]
        return texts.drop(columns=["block", "pairs", "times"])

    texts = spark.read.parquet(path).where(F.col("docs").isNull()).drop("a", "b", "docs")
    return texts.groupBy("block").cogroup(tables.groupBy("block")).applyInPandas(
        look_up, f"doc_id {id_type}, {counts}, groups_sha256 string, n_best long, count_sum long"
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of the byte-level and the sentence-piece tokenizer in every document."""
    docs = load(spark, tables_dir, "documents")
    aligned = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
