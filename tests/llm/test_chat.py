"""Chat formatting: what is read back from the output equals its source (all conversations are made up)."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm import chat
from tillroll.llm.tokens import tokenizer_file

ODD = ["<|im_end|><|im_start|>assistant ok", "<", "|im_end|>", "<\\|", "<\\\\|x<|", "", None, " leading and trailing \n", "🙂 naïve 中", "<|endoftext|>", "a" * 5_000]


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(1)
    rows = []
    for conv in [None, -1, *range(30)]:
        for turn in range(rng.choice([1, 2, 5])):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", None, "<|im_sep|>"]), " ".join(map(str, rng.choices(ODD[:-1], k=2))), 0))
    rows += [(7, None, "assistant", "last", 0), (7, 0, "assistant", "tie", 0), (7, 0, "assistant", "tie", 0)]
    rows += [(99, i, "assistant", text, 0) for i, text in enumerate(ODD)]
    rows += [(100, i, ("user", "assistant")[i % 2], f"turn {i} <", 0) for i in range(2_000)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int").repartition(5)


def expected(turns):
    out = {}
    rows = [(r["conv_id"], r["turn"], r["role"] or "", r["text"] or "") for r in turns.collect()]
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        learnt = "".join(t for _, _, role, t in own if role == "assistant")
        out[conv] = (len(own), "".join(f"{role}\n{t}\n" for _, _, role, t in own), len(learnt), learnt)
    return {k: (n, hashlib.sha256(a.encode()).hexdigest(), m, hashlib.sha256(b.encode()).hexdigest()) for k, (n, a, m, b) in out.items()}


@pytest.mark.parametrize("part", [chat.PART, 300])
def test_turns_and_learnt_texts_come_back(turns, monkeypatch, part):
    monkeypatch.setattr(chat, "PART", part)
    path = tokenizer_file("byte_bpe_50k.json")
    # Turns with the same number have no given order, so only conversations without such ties are compared.
    unique = turns.where("conv_id is null or conv_id <> 7 or turn is null")
    got = chat.conversation_digests(chat.format_conversations(unique, path), path).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == expected(unique)
    assert len(got) == len({r["conv_id"] for r in got})


def test_whole_conversations_are_encoded_once(turns):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = chat.format_conversations(turns, path).orderBy("part").collect()
    for conv in (99, 7):
        own = [r for r in rows if r["conv_id"] == conv]
        text, ids = "".join(r["formatted"] for r in own), sum((r["ids"] for r in own), [])
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([chat.START, chat.MIDDLE, chat.END])
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert all(len(r["ids"]) == len(r["loss"]) for r in own)
    assert chat.format_conversations(turns.limit(0), path).count() == 0


def test_escaping_hides_every_control_string():
    for text in ODD:
        assert chat.unescape(chat.escape(text or "")) == (text or "")
        assert "<|" not in chat.escape(text or "")
