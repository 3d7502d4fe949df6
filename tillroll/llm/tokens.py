"""Token ids and token counts of whole texts, worked out once per distinct pre-token."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.plans.common import load

#: Python counts four control characters as white space that Unicode, and so the tokenizers, do not.
SPACE, LETTER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Letters up to a punctuation mark or the end of a word, so that a word is the same pre-token in any place.
LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ]++"
PLAIN = LETTERS + r"(?=[ \t\n.,;:!?]|\Z)"
#: Plain words and what else stands between white space; no tokenizer here joins two of these.
WORD = re.compile(f"{PLAIN}|{LETTER}+")
#: The same with the space before a word, which belongs to it, and with white space.
SPACED = re.compile(f" ?{PLAIN}| ?{LETTER}+|{SPACE}+(?!{LETTER})|{SPACE}+")
#: Distinct pre-tokens a Python worker keeps before it starts afresh.
MEMORY = 1_000_000


@cache
def _tokenizer(path: str, purpose: str) -> tuple[Tokenizer, dict]:
    """A tokenizer and what it has worked out so far; the tasks that one Python worker runs in turn share both."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores belong to other tasks
    return Tokenizer.from_file(path), {}


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of whole texts under a byte-level tokenizer file, without added special tokens; NULL is empty.

    Each task gathers the distinct pre-tokens of a batch of texts, counts the
    pieces of those it has not met before, and adds up pieces times frequency
    for each text.  No ids are kept, and nothing is shuffled.  The strings of
    special tokens inside a text are treated as the library treats them.
    """

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, pieces = _tokenizer(tokenizer_path, "pieces")
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        for texts in batches:
            out = []
            for text in texts:
                if text and any(s in text for s in special):
                    # The library cuts the text there before it looks at white space.
                    out.append(len(tokenizer.encode(text, add_special_tokens=False)))
                    continue
                frequencies = Counter(SPACED.findall(text or ""))
                if len(pieces) > MEMORY:
                    pieces.clear()
                new = [w for w in frequencies if w not in pieces]
                pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                out.append(sum(map(int.__mul__, map(pieces.__getitem__, frequencies), frequencies.values())))
            yield pd.Series(out, dtype="int64")

    return counts(text)


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What each plain letter has become when the tokenizer's model gets it."""
    letters = filter(re.compile(LETTERS).fullmatch, map(chr, range(256)))
    normalised = {ord(c): tokenizer.normalizer.normalize_str(c) for c in letters}
    return {c: "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(n)) for c, n in normalised.items()}


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Ids of whole texts and ``end_id``, as little-endian 32-bit integers in one binary value.

    For tokenizers that drop white space: a text's ids are those of its words,
    so each distinct word is encoded once per worker.  Words of plain letters
    go straight to the tokenizer's model, letter by letter in the form that
    its normaliser and pre-tokeniser give them; others take the whole way.
    NULL is empty.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known = _tokenizer(tokenizer_path, "ids")
        model, forms, plain = tokenizer.model, _letter_forms(tokenizer), re.compile(LETTERS).fullmatch
        end = array("I", [end_id]).tobytes()
        for texts in batches:
            out = []
            for text in texts:
                words = WORD.findall(text or "")
                if len(known) > MEMORY:
                    known.clear()
                new = set(words).difference(known)
                other = [w for w in new if not plain(w)]
                for word, encoded in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False)):
                    known[word] = array("I", encoded.ids).tobytes()
                for word in new.difference(other):
                    known[word] = array("I", [t.id for t in model.tokenize(word.translate(forms))]).tobytes()
                out.append(b"".join(map(known.__getitem__, words)) + end)
            yield pd.Series(out, dtype="object")

    return ids(text)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = load(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
