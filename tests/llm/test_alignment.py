"""Token alignment against a comparison of every token pair over small made-up texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import alignment
from tillroll.llm.tokens import tokenizer_file

TEXTS = [
    "Das Haus steht am See.", "The  houses\n\nstand, don't they?", "naïve 中文 🙂 12345", None, "", " ", "<|endoftext|> <s> <0x41>",
    "Das Haus steht am See.", "a" * 30_000, "word " * 3_000, "cut▁off", "tab\tand\r\nline", "　wide space", "é é ﬁ",
]


def brute_force(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, written groups)`` per text, from all pairs of tokens."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    to_bytes = {c: i for i, c in _visible_bytes().items()}
    rows = []
    for text in texts:
        x, y = [], []
        if text:
            x = [(i, bytes(to_bytes[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
            if not b"".join(p for _, p in x) == b"".join(p for _, p in y) == (" " + text).encode():
                x, y = [], []
        spans = []
        for side in (x, y):
            end = np.cumsum([len(p) for _, p in side]).tolist()
            spans.append([(i, e - len(p), e) for (i, p), e in zip(side, end)])
        x, y = spans
        links, first = [], 0
        for i, start, end in x:
            while first < len(y) and y[first][2] <= start:
                first += 1
            for j, from_, to in y[first:]:
                if from_ >= end:
                    break
                links.append((i, j))
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(x), len(y), len(cuts), links, ";".join(groups)))
    count = Counter(pair for row in rows for pair in set(row[3]))
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for n_a, n_b, n_groups, links, groups in rows
    ]


def _visible_bytes():
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(visible)))}


@pytest.fixture
def small_blocks(monkeypatch):
    """Few texts in a block and few ends in a piece, so that both are cut often."""
    monkeypatch.setattr(alignment, "DOCUMENTS", 3)


def test_alignment_equals_all_token_pairs(spark, small_blocks):
    rows = [(i, t, "kept", -1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(3)
    got = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in columns) for r in got.orderBy("doc_id").collect()] == brute_force(TEXTS)
    empty = alignment.align_tokenizers(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert empty.count() == 0


def test_pieces_of_any_size_give_the_same_links():
    rng = np.random.default_rng(2)
    for density in (0.1, 0.5, 1.0):
        a, b = (np.append(np.flatnonzero(rng.random(400) < density), 400) for _ in range(2))
        whole = alignment.link_tokens(a, b)
        every = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]
        if 0 not in a and 0 not in b:
            assert list(zip(whole.a, whole.b)) == every
        for work in (1, 2, 7, 64):
            assert all((x == y).all() for x, y in zip(whole, alignment.link_tokens(a, b, work)))
